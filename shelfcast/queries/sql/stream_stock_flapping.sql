SELECT shop_id, item_id, count(*) AS readings, count(*) FILTER (flipped) AS flips,
       max(observed_at) FILTER (flipped) AS last_flip_at, last(for_sale ORDER BY observed_at, update_id) AS for_sale
FROM (SELECT *, for_sale != lag(for_sale) OVER (PARTITION BY shop_id, item_id ORDER BY observed_at, update_id) AS flipped
      FROM stock_readings WHERE item_id IS NOT NULL)
GROUP BY shop_id, item_id
HAVING flips >= 3
