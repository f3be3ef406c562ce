-- The changes of each shop's last snapshot that can be pushed.
SELECT shop_id, item_id, group_id, new_availability AS status, new_availability != 'out_of_stock' AS available,
       if(delta_include_title, nullif(clamped(new_title, 150), ''), NULL) AS title
FROM item_events JOIN snapshot_list USING (shop_id, saved_at) JOIN shop_configs USING (shop_id)
WHERE age = 0 AND (stock_changed OR title_changed AND delta_include_title) AND group_id != ''
  AND new_availability IN ('in_stock', 'out_of_stock', 'pre_order', 'backorder')
