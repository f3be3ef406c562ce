-- The run report without the size of the files, which depends on compression.
WITH products AS (
    SELECT shop_id, count(DISTINCT coalesce(group_id, item_id)) AS products FROM published_rows GROUP BY shop_id
), compared AS (
    SELECT shop_id, count(*) FILTER (change = 'added') AS added, count(*) FILTER (change = 'removed') AS removed,
           count(*) FILTER (price_changed) AS price_changed, count(*) FILTER (stock_changed) AS stock_changed
    FROM (SELECT DISTINCT shop_id FROM load_saved_state) LEFT JOIN dry_run_preview USING (shop_id)
    GROUP BY shop_id
), reasons AS (
    SELECT shop_id, list(reason ORDER BY rank)[1:5] AS reasons FROM reject_reason_ranking GROUP BY shop_id
), figures AS (
    SELECT shop_id, total, written, skipped, invalid + duplicates AS errors, products, shard_count AS shards,
           added IS NULL AS first_run, added, removed, price_changed, stock_changed, coalesce(reasons, []) AS top_reasons
    FROM snapshot_guards JOIN products USING (shop_id) JOIN shop_settings USING (shop_id)
    LEFT JOIN compared USING (shop_id) LEFT JOIN reasons USING (shop_id)
)
SELECT shop_id, masked_domain AS shop, exit_code, figures.* EXCLUDE (shop_id)
FROM snapshot_guards LEFT JOIN masked_domains USING (shop_id) LEFT JOIN figures USING (shop_id)
