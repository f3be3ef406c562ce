-- The first copy of every variant whose id has a number.
SELECT *, id_number(id) AS item_id, bare_barcode(barcode) AS code
FROM product_variants WHERE item_id IS NOT NULL
QUALIFY fetch_seq = min(fetch_seq) OVER (PARTITION BY shop_id, item_id)
