SELECT shop_id, item_id, saved_at, availability, price, sale_price, title, group_id, legacy
FROM saved_items
QUALIFY saved_at = max(saved_at) OVER (PARTITION BY shop_id) AND version = 2
