SELECT record_id, one[1] AS rule, one[2] AS field, shop_id
FROM (SELECT record_id, shop_id, unnest(shape_checks(r)) AS one FROM feed_records r)
WHERE one[3]
UNION
SELECT record_id, 'unknown_field', extra.name, shop_id
FROM (SELECT record_id, shop_id, unnest(extra_fields) AS extra FROM feed_records)
WHERE extra.name IS NOT NULL
