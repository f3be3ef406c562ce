-- The items of every snapshot.
SELECT * EXCLUDE (items) FROM saved_items JOIN snapshot_list USING (shop_id, saved_at) WHERE version = 2
