SELECT shop_id, item_id, record_id, title, price, availability, duplicates
FROM feed_records
JOIN (SELECT kept_record_id AS record_id, count(*) - 1 AS duplicates FROM validate_and_dedupe_feed GROUP BY ALL)
USING (record_id)
