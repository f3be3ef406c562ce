SELECT shop_id, saved_at, snapshot_no = 1 AS first_run, items,
       count(*) FILTER (change = 'added') AS added, count(*) FILTER (change = 'removed') AS removed,
       count(*) FILTER (price_changed) AS price_changed, count(*) FILTER (stock_changed) AS stock_changed,
       count(*) FILTER (title_changed) AS title_changed, count(*) FILTER (change = 'changed') AS changed
FROM snapshot_list LEFT JOIN item_events USING (shop_id, saved_at)
GROUP BY ALL
