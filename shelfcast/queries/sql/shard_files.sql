-- Every shard of the shops with a legal shard count, with the name of its file.
SELECT shop_id, shard_count, shard::INT AS shard,
       if(shard_count = 1, remote_filename, regexp_replace(
           remote_filename, '(\.jsonl\.gz|\.csv\.gz|\.tsv\.gz|\.parquet)?$', printf('-%04d\0', shard))) AS file_name
FROM (SELECT *, unnest(range(shard_count)) AS shard FROM shop_settings WHERE shard_count BETWEEN 1 AND 64)
