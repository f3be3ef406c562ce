-- Every snapshot with its size and its place among its shop's.
SELECT shop_id, saved_at, count(*) AS items, row_number() OVER in_time AS snapshot_no,
       row_number() OVER (PARTITION BY shop_id ORDER BY saved_at DESC) - 1 AS age,
       lead(saved_at) OVER in_time AS next_saved_at
FROM saved_items WHERE version = 2
GROUP BY shop_id, saved_at
WINDOW in_time AS (PARTITION BY shop_id ORDER BY saved_at)
