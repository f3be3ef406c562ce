WITH plans AS (
    SELECT shop_id, export_status, coalesce(use_bulk, false) AS bulk, coalesce(page_size, 100) AS size,
           NOT (bulk OR coalesce(refuses_filter, false)) AS active_only,
           [name FOR name IN ['featured_media', 'inventory', 'inventory_item', 'media_gallery', 'product_category', 'seo',
                              'variant_image', 'variants_count']
            IF list_contains(refused_groups, name) OR (bulk AND name = 'media_gallery')] AS dropped_groups,
           greatest(if(restore_rate IS NULL OR isnan(restore_rate), 50, restore_rate), 1) AS rate
    FROM running_shops LEFT JOIN shop_services USING (shop_id)
), sized AS (
    SELECT *, (SELECT count(*) FROM product_variants v
               WHERE v.shop_id = p.shop_id AND (upper(v.product.status) = 'ACTIVE' OR NOT p.active_only)) AS held,
           (SELECT count(*) FROM read_bulk_export e WHERE e.shop_id = p.shop_id AND kind = 'variant') AS exported,
           (SELECT count(*) FROM read_bulk_export e WHERE e.shop_id = p.shop_id AND kind = 'corrupt') AS damaged
    FROM plans p
), possible AS (
    SELECT *, unnest(range(1, 6)) AS attempt
    FROM (SELECT *, unnest(range(1, last_page + 1)) AS page_no
          FROM (SELECT shop_id, size, rate, greatest((held + size - 1) // size, 1) AS last_page FROM sized WHERE NOT bulk))
), made AS (
    SELECT p.*, if(r.attempt IS NULL, 200, coalesce(http_status, 0)) AS status, coalesce(points_left, 2000) AS points,
           min(p.attempt) FILTER (p.attempt = 5 OR status NOT IN (0, 429, 500, 502, 503, 504))
               OVER (PARTITION BY p.shop_id, p.page_no) AS last_attempt
    FROM possible p LEFT JOIN service_replies r USING (shop_id, page_no, attempt)
    QUALIFY p.attempt <= last_attempt
), asked AS (
    SELECT *, min(page_no) FILTER (attempt = last_attempt AND status != 200) OVER (PARTITION BY shop_id) AS lost_page
    FROM made
    QUALIFY page_no <= coalesce(lost_page, last_page)
), paged AS (
    SELECT shop_id, lost_page, count(*) FILTER (status = 200) AS arrived, count(*) FILTER (attempt > 1) AS repeated,
           sum(round(if(attempt > 1, 2 ** (attempt - 2), 0)
                     + if(status = 200 AND page_no < last_page, greatest(size - points, 0) / rate, 0), 3)) AS waited
    FROM asked GROUP BY ALL
)
SELECT shop_id, if(bulk, 'bulk', 'paged') AS mode, active_only, dropped_groups, coalesce(arrived, 0) AS pages,
       coalesce(repeated, 0) AS retries, coalesce(waited, 0) AS waited_seconds,
       CASE WHEN bulk AND export_status IS DISTINCT FROM 'COMPLETED' THEN 'unfinished_export'
            WHEN bulk AND damaged > 0 THEN 'corrupt_export' WHEN lost_page IS NOT NULL THEN 'lost_page' END AS failure,
       CASE WHEN failure IS NOT NULL THEN 0 WHEN bulk THEN exported ELSE held END AS variants
FROM sized LEFT JOIN paged USING (shop_id)
