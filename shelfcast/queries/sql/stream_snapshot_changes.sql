SELECT shop_id, item_id, age = 0 AS listed, availability, price, sale_price, title, events, last_event_at
FROM snapshot_items
JOIN (SELECT shop_id, item_id, count(*) AS events, max(saved_at) AS last_event_at FROM item_events GROUP BY ALL)
USING (shop_id, item_id)
QUALIFY age = min(age) OVER (PARTITION BY shop_id, item_id)
