SELECT fetch_seq, clamped(full_title, 150) AS title, clamped(maker, 70) AS brand, product_category
FROM (SELECT fetch_seq, coalesce(tidy(product.vendor), tidy(default_brand)) AS maker,
             coalesce(tidy(product.category.full_name), tidy(product.product_type)) AS product_category
      FROM product_variants JOIN shop_settings USING (shop_id))
JOIN full_titles USING (fetch_seq)
