WITH sources AS (
    SELECT fetch_seq, tidy(product.featured_media.preview.image.url) AS featured,
           coalesce(tidy(image.url), featured) AS image_url,
           [tidy(node.preview.image.url) FOR node IN product.media.nodes] AS gallery,
           if(emit_additional_images IS FALSE, 0, coalesce(max_additional_images, 10)) AS room
    FROM product_variants JOIN shop_settings USING (shop_id)
), candidates AS (
    SELECT DISTINCT fetch_seq, url, coalesce(list_position(gallery, url), 0) AS place, room
    FROM (SELECT *, unnest(list_concat(gallery, [featured])) AS url FROM sources)
    WHERE url IS NOT NULL AND url IS DISTINCT FROM image_url AND NOT is_bad_url(url)
), extras AS (
    SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY fetch_seq ORDER BY place) <= room
)
SELECT fetch_seq, image_url, string_agg(url, ',' ORDER BY place) AS additional_image_urls
FROM sources LEFT JOIN extras USING (fetch_seq)
GROUP BY ALL
