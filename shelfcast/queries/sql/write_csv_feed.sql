SELECT shop_id, nullif(COLUMNS(* EXCLUDE (shop_id)), '') FROM write_parquet_feed
