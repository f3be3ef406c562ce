SELECT shop_id, item_id, gtin14, count(*) OVER in_shop AS items, count(DISTINCT group_id) OVER in_shop AS products,
       arg_min(item_id, fetch_seq) OVER in_shop AS first_item_id, count(DISTINCT shop_id) OVER (PARTITION BY gtin14) AS shops
FROM (SELECT *, lpad(code, 14, '0') AS gtin14, id_number(product.id) AS group_id FROM first_fetched WHERE is_gtin(code))
WINDOW in_shop AS (PARTITION BY shop_id, gtin14)
QUALIFY items > 1
