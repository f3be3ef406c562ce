SELECT shop_id, one[1] AS field_group, count(*) AS total, count(*) FILTER (one[2]) AS present, present = 0 AS denied
FROM (SELECT shop_id, unnest([
          ('variant_image', image IS NOT NULL),
          ('variants_count', product.variants_count IS NOT NULL),
          ('product_category', product.category IS NOT NULL),
          ('seo', product.seo IS NOT NULL),
          ('featured_media', product.featured_media IS NOT NULL),
          ('media_gallery', product.media IS NOT NULL),
          ('inventory', inventory_quantity IS NOT NULL OR inventory_policy IS NOT NULL),
          ('inventory_item', inventory_item IS NOT NULL)]) AS one
      FROM product_variants)
GROUP BY shop_id, field_group
