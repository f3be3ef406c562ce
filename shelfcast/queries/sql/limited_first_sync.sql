WITH taken AS (
    SELECT *, count(*) FILTER (outcome = 'written') OVER (PARTITION BY shop_id ORDER BY fetch_seq) AS position
    FROM variant_outcomes
    QUALIFY position < 100 OR position = 100 AND outcome = 'written'
), counted AS (
    SELECT shop_id, count(*) AS rows_read, max(position) AS written FROM taken GROUP BY shop_id
)
SELECT t.shop_id, t.item_id, position::INT AS position, fetch_seq, title, price, availability, rows_read
FROM taken t JOIN counted USING (shop_id) JOIN running_shops USING (shop_id) JOIN mapped_rows USING (fetch_seq)
WHERE outcome = 'written' AND verdict_of(written, rows_read) = 'ok'
