SELECT shop_id, one[2] AS field, count(*) AS total, count(*) FILTER (one[3]) AS missing, missing / total AS miss_rate,
       miss_rate > coalesce(any_value(max_reject_ratio), 0.35) AS blocking
FROM (SELECT shop_id, unnest(value_checks(r)) AS one FROM (SELECT *, '' AS list_amount FROM feed_records) r)
LEFT JOIN shop_configs USING (shop_id)
WHERE one[1] = 'required'
GROUP BY shop_id, field
