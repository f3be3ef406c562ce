SELECT e.* EXCLUDE (saved_at, new_title) FROM item_events e JOIN snapshot_list USING (shop_id, saved_at) WHERE age = 0
