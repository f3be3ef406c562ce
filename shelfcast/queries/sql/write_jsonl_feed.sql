SELECT shop_id, len([kind FOR kind IN json_type(to_json(r), '$.*') IF kind != 'NULL'])::INT - 1 AS key_count,
       * EXCLUDE (shop_id)
FROM native_records r
