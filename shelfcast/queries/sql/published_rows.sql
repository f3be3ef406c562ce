-- The rows of the feeds that a full run publishes.
SELECT * FROM mapped_rows SEMI JOIN publishing_shops USING (shop_id)
WHERE fetch_seq IN (SELECT fetch_seq FROM variant_outcomes WHERE outcome = 'written')
