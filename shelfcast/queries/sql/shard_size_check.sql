WITH too_few AS (
    SELECT DISTINCT shop_id, shards
    FROM (SELECT *, unnest(range(1, 65)) AS shards FROM shard_routing)
    GROUP BY shop_id, shards, ('0x' || sha1(item_id)[1:2])::INT % shards
    HAVING count(*) > 500000
), needed AS (
    SELECT shop_id, min(shards)::INT AS needed_shards
    FROM (SELECT shop_id, unnest(range(1, 65)) AS shards FROM shop_configs) ANTI JOIN too_few USING (shop_id, shards)
    GROUP BY shop_id
)
SELECT shop_id, shard, items, items / greatest(sum(items) OVER (PARTITION BY shop_id), 1) AS share,
       items > 500000 AS over_limit, needed_shards
FROM (SELECT shop_id, shard, count(item_id) AS items
      FROM shard_files LEFT JOIN shard_routing USING (shop_id, shard) GROUP BY ALL)
LEFT JOIN needed USING (shop_id)
