SELECT shop_id, item_id, 2 AS version, TIMESTAMP '2026-03-09 07:20:00' AS saved_at,
       concat(availability, chr(31), price, chr(31), sale_price, chr(31), title, chr(31), group_id) AS fingerprint
FROM published_rows
UNION ALL
SELECT shop_id, item_id, version, saved_at, fingerprint
FROM saved_items ANTI JOIN publishing_shops USING (shop_id)
QUALIFY saved_at = max(saved_at) OVER (PARTITION BY shop_id)
