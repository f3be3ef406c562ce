SELECT fetch_seq, shop_id,
       CASE WHEN upper(product.status) IS DISTINCT FROM 'ACTIVE' THEN 'not_active'
            WHEN tidy(product.online_store_url) IS NULL THEN 'no_url'
            WHEN is_bad_url(product.online_store_url) THEN 'bad_url'
            WHEN len(hits) > 0 THEN 'excluded_tag'
            WHEN (amount_of(price) > 0) IS NOT TRUE THEN 'bad_price'
            WHEN amount_of(price) < amount_of(min_price) THEN 'below_min_price'
            WHEN image_url IS NULL THEN 'no_image'
            WHEN is_bad_url(image_url) THEN 'bad_image_url'
            WHEN brand IS NULL THEN 'no_brand'
            WHEN t.title IS NULL THEN 'no_title'
            WHEN id_number(id) IS NULL THEN 'bad_id' END AS reason,
       if(reason = 'excluded_tag', list_sort(hits), NULL) AS matched_tags
FROM (SELECT *, list_distinct(list_intersect([lower(tidy(tag)) FOR tag IN product.tags],
                                             [lower(tidy(tag)) FOR tag IN exclude_tags])) AS hits
      FROM product_variants JOIN shop_settings USING (shop_id))
JOIN feed_images USING (fetch_seq) JOIN feed_titles t USING (fetch_seq)
