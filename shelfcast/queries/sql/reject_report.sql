SELECT shop_id, position::INT AS position, item_id, nullif(clamped(shown, 120), '') AS title, reason
FROM (SELECT o.*, if(outcome = 'skipped', v.title, m.title) AS shown,
             row_number() OVER (PARTITION BY o.shop_id ORDER BY fetch_seq) AS position
      FROM variant_outcomes o SEMI JOIN publishing_shops USING (shop_id)
      JOIN product_variants v USING (fetch_seq) LEFT JOIN mapped_rows m USING (fetch_seq)
      WHERE outcome != 'written')
WHERE position <= 200
