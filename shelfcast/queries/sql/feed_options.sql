WITH chosen AS (
    SELECT fetch_seq, coalesce(trimmed(entry.name), '') AS name, min(place) AS place,
           arg_max(trimmed(entry.value), place) AS value
    FROM (SELECT fetch_seq, unnest(selected_options) AS entry, generate_subscripts(selected_options, 1) AS place
          FROM product_variants)
    WHERE trimmed(entry.value) != '' AND name != 'Title'
    GROUP BY ALL
), gathered AS (
    SELECT fetch_seq,
           list({'name': name, 'value': value} ORDER BY place) AS variant_dict,
           arg_min(clamped(value, 40), place) FILTER (lower(name) IN ('color', 'colour', '颜色')) AS color,
           arg_min(clamped(value, 20), place) FILTER (lower(name) IN ('size', '尺码', '尺寸')) AS size,
           arg_min(clamped(value, 100), place) FILTER (lower(name) IN ('material', '材质')) AS material
    FROM chosen GROUP BY fetch_seq
)
SELECT fetch_seq, variant_dict, color, size, material,
       if(size IS NOT NULL, nullif(store_country, ''), NULL) AS size_system,
       if(variant_dict IS NOT NULL AND product_title != title, clamped(product_title, 150), NULL) AS item_group_title,
       coalesce(declared > 1, variant_dict IS NOT NULL)::TEXT AS listing_has_variations
FROM (SELECT fetch_seq, shop_id, tidy(product.title) AS product_title, product.variants_count.count AS declared
      FROM product_variants)
JOIN shop_settings USING (shop_id) JOIN feed_titles USING (fetch_seq) LEFT JOIN gathered USING (fetch_seq)
