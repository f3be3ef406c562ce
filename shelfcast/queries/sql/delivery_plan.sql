-- Which snapshots are delivered, by comparing their whole content instead of a digest.
SELECT shop_id, saved_at, len(content) AS items,
       content IS NOT DISTINCT FROM lag(content) OVER (PARTITION BY shop_id ORDER BY saved_at) AS unchanged,
       if(unchanged AND skip_upload_when_unchanged, 'skipped', 'delivered') AS action
FROM (SELECT shop_id, saved_at, list([item_id, fingerprint] ORDER BY item_id) AS content FROM snapshot_items GROUP BY ALL)
JOIN shop_configs USING (shop_id)
