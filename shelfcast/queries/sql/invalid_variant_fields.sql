WITH problems AS (
    SELECT fetch_seq, shop_id, item_id, to_json(m) AS fields, unnest(value_checks(m) || shape_checks(m)) AS one
    FROM (SELECT *, regexp_extract(price, '^([^ ]*) [^ ]*$', 1) AS list_amount FROM mapped_rows) m
    WHERE fetch_seq IN (SELECT fetch_seq FROM variant_outcomes WHERE outcome = 'invalid')
)
SELECT p.fetch_seq, one[1] AS rule, one[2] AS field, p.shop_id, item_id, nullif(fields ->> one[2], '') AS value,
       o.feed_field IS NOT NULL AS overridden
FROM problems p LEFT JOIN metafield_overrides o ON o.fetch_seq = p.fetch_seq AND o.feed_field = one[2]
WHERE one[3] AND one[1] IS NOT NULL
