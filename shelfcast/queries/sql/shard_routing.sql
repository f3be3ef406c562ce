SELECT DISTINCT shop_id, item_id, shard, file_name
FROM feed_records JOIN shard_files USING (shop_id)
WHERE item_id != '' AND shard = ('0x' || sha1(item_id)[1:2])::INT % shard_count
