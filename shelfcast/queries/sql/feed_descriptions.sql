-- DuckDB can't decode character references: the function decode_entities has to be registered first.
SELECT fetch_seq, clamped(chosen, 5000) AS description,
       CASE WHEN seo IS NOT NULL THEN 'seo'
            WHEN html IS NOT NULL THEN 'html'
            WHEN chosen IS NOT NULL THEN 'title' END AS origin
FROM (SELECT fetch_seq,
             if(prefer_seo_description IS FALSE, NULL, tidy(product.seo.description)) AS seo,
             regexp_replace(product.description_html,
                            '<br[\t-\r\x1c-\x20\x85\p{Z}]*/?>|</(p|div|li|tr|h[1-6])>', ' ', 'gi') AS unbroken,
             decode_entities(regexp_replace(unbroken, '<[^>]+>', ' ', 'g')) AS decoded,
             regexp_replace(tidy(decoded), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g') AS html,
             coalesce(seo, html, full_title) AS chosen
      FROM product_variants JOIN shop_settings USING (shop_id) JOIN full_titles USING (fetch_seq))
