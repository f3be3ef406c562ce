WITH checked AS (
    SELECT fetch_seq, item_id,
           [one[1] FOR one IN value_checks(m) || shape_checks(m) IF one[3] AND one[1] IS NOT NULL] AS rules
    FROM (SELECT *, regexp_extract(price, '^([^ ]*) [^ ]*$', 1) AS list_amount FROM mapped_rows) m
), screened AS (
    SELECT fetch_seq, v.shop_id, if(s.reason IS NULL, item_id, id_number(id)) AS item_id, s.reason AS skip_reason,
           nullif(array_to_string(
               list_filter(rules, lambda rule, place: list_position(rules, rule) = place)[1:3], '; '), '') AS broken
    FROM product_variants v JOIN running_shops USING (shop_id)
    JOIN variant_skip_reasons s USING (fetch_seq) LEFT JOIN checked USING (fetch_seq)
), claimed AS (
    SELECT *, min(fetch_seq) FILTER (skip_reason IS NULL AND broken IS NULL) OVER (PARTITION BY shop_id, item_id) AS first_seq
    FROM screened
)
SELECT fetch_seq, shop_id, item_id,
       CASE WHEN skip_reason IS NOT NULL THEN 'skipped' WHEN broken IS NOT NULL THEN 'invalid'
            WHEN fetch_seq > first_seq THEN 'duplicate' ELSE 'written' END AS outcome,
       coalesce(skip_reason, broken, if(outcome = 'duplicate', 'duplicate_item_id', NULL)) AS reason
FROM claimed
