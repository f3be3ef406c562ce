SELECT shop_id, item_id, file_name, group_id, title, description, url, brand, image_url, gtin,
       price, sale_price, availability
FROM map_variants_to_feed SEMI JOIN published_rows USING (fetch_seq) JOIN shard_files USING (shop_id)
WHERE shard = ('0x' || sha1(item_id)[1:2])::INT % shard_count
