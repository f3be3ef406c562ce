WITH paid AS (
    SELECT *, coalesce(nullif(sale_price, ''), price) AS paid, split_part(paid, ' ', 2) AS currency,
           try_cast(split_part(paid, ' ', 1) AS DECIMAL(30, 2)) AS amount
    FROM snapshot_items WHERE is_money(paid)
)
SELECT n.shop_id, n.saved_at, n.item_id, o.paid AS old_paid, n.paid AS new_paid,
       CASE WHEN o.currency != n.currency THEN 'currency'
            WHEN o.amount >= 10 * n.amount OR n.amount >= 10 * o.amount THEN 'suspect'
            WHEN n.amount > o.amount THEN 'up' ELSE 'down' END AS kind,
       if(o.currency = n.currency, n.amount::DOUBLE / nullif(o.amount, 0)::DOUBLE, NULL) AS ratio
FROM paid o JOIN paid n ON (o.shop_id, o.item_id, o.snapshot_no + 1) = (n.shop_id, n.item_id, n.snapshot_no)
WHERE o.paid != n.paid
