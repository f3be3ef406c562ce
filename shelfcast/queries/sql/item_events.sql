-- Every item that a snapshot adds, removes or changes against the one before.
SELECT shop_id, item_id, saved_at,
       CASE WHEN o.item_id IS NULL THEN 'added' WHEN n.item_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(o.price != n.price OR o.sale_price != n.sale_price, false) AS price_changed,
       coalesce(o.availability != n.availability, false) AS stock_changed,
       coalesce(o.title != n.title, false) AS title_changed,
       o.availability AS old_availability, n.availability AS new_availability, o.price AS old_price, n.price AS new_price,
       coalesce(n.group_id, o.group_id) AS group_id, n.title AS new_title
FROM (SELECT * REPLACE (next_saved_at AS saved_at) FROM snapshot_items WHERE age > 0) o
FULL JOIN snapshot_items n USING (shop_id, item_id, saved_at)
WHERE change != 'changed' OR price_changed OR stock_changed OR title_changed
