SELECT shop_id, date_trunc('hour', observed_at) AS hour_start, count(*) AS readings,
       count(*) FILTER (NOT for_sale) AS not_for_sale,
       count(*) FILTER (for_sale AND inventory_policy = 'CONTINUE' AND inventory_quantity <= 0) AS oversold,
       count(*) FILTER (received_at > observed_at + INTERVAL 10 MINUTE) AS late
FROM stock_readings GROUP BY ALL
