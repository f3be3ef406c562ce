WITH listed AS (
    SELECT *, availability != 'out_of_stock' AS available
    FROM load_saved_state WHERE availability IN ('in_stock', 'pre_order', 'backorder', 'out_of_stock')
), held AS (
    SELECT shop_id, item_id, for_sale,
           (epoch_us(lead(observed_at, 1, TIMESTAMP '2026-03-09 07:20:00')
                     OVER (PARTITION BY shop_id, item_id ORDER BY observed_at, update_id)) - epoch_us(observed_at)) AS micros
    FROM listed JOIN stock_readings USING (shop_id, item_id)
    WHERE observed_at > saved_at AND observed_at < TIMESTAMP '2026-03-09 07:20:00'
)
SELECT shop_id, count(DISTINCT item_id) AS items,
       count(DISTINCT item_id) FILTER (for_sale != available AND micros > 0) AS stale_items,
       coalesce(sum(micros) FILTER (available AND NOT for_sale), 0) / 1e6 AS oversold_seconds,
       coalesce(sum(micros) FILTER (for_sale AND NOT available), 0) / 1e6 AS hidden_seconds
FROM listed LEFT JOIN held USING (shop_id, item_id)
GROUP BY shop_id
