SELECT shop_id, item_id, update_id, observed_at, min(observed_at) OVER (PARTITION BY shop_id, item_id) AS first_observed_at,
       available_for_sale, inventory_quantity, inventory_policy, price
FROM stock_readings WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY observed_at DESC, update_id DESC) = 1
