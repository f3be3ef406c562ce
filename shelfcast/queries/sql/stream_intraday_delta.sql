SELECT shop_id, item_id, coalesce(id_number(product_id), item_id) AS group_id, availability_of(r, s) AS status,
       status != 'out_of_stock' AS available, observed_at
FROM stock_readings r JOIN shop_settings s USING (shop_id) JOIN load_saved_state b USING (shop_id, item_id)
WHERE observed_at > saved_at
QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY observed_at DESC, update_id DESC) = 1
    AND status != b.availability
