WITH products AS (
    SELECT shop_id, coalesce(nullif(group_id, ''), item_id) AS group_id, saved_at, snapshot_no, next_saved_at,
           bool_and(availability = 'out_of_stock') AS sold_out
    FROM snapshot_items GROUP BY ALL
), spells AS (
    SELECT shop_id, group_id, min(saved_at) AS started_at, arg_max_null(next_saved_at, saved_at) AS ended_at,
           count(*)::INT AS snapshots
    FROM (SELECT *, snapshot_no - row_number() OVER (PARTITION BY shop_id, group_id ORDER BY saved_at) AS spell
          FROM products WHERE sold_out)
    GROUP BY shop_id, group_id, spell
)
SELECT s.*, CASE WHEN ended_at IS NULL THEN 'open' WHEN p.saved_at IS NULL THEN 'delisted' ELSE 'restocked' END AS ending
FROM spells s LEFT JOIN products p ON p.shop_id = s.shop_id AND p.group_id = s.group_id AND p.saved_at = s.ended_at
