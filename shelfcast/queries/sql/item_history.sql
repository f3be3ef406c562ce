SELECT shop_id, item_id, saved_at AS valid_from, valid_to, availability, price, sale_price, title, ended_by
FROM (SELECT shop_id, item_id, saved_at, lead(saved_at) OVER in_time AS valid_to, lead(change) OVER in_time AS ended_by
      FROM item_events WINDOW in_time AS (PARTITION BY shop_id, item_id ORDER BY saved_at))
JOIN snapshot_items USING (shop_id, item_id, saved_at)
