SELECT record_id, one[1] AS rule, one[2] AS field, shop_id
FROM (SELECT record_id, shop_id, unnest(value_checks(r)) AS one
      FROM (SELECT *, regexp_extract(price, '^([^ ]*) [^ ]*$', 1) AS list_amount FROM feed_records) r)
WHERE one[3] AND rule IS NOT NULL
