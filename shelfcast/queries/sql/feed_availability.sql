SELECT fetch_seq,
       availability_of(v, s) AS availability,
       (DATE '2026-03-09' + CASE
           WHEN availability = 'pre_order' THEN preorder_lead_days
           WHEN availability = 'backorder' AND oversell_availability != 'pre_order' AND backorder_restock_days > 0
               THEN backorder_restock_days
       END)::TEXT AS availability_date
FROM product_variants v JOIN shop_settings s USING (shop_id)
