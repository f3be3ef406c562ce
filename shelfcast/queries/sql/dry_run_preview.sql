SELECT shop_id, item_id,
       CASE WHEN b.item_id IS NULL THEN 'added' WHEN p.item_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       change = 'changed' AND (b.price != p.price OR b.sale_price != coalesce(p.sale_price, '')) AS price_changed,
       change = 'changed' AND b.availability != p.availability AS stock_changed,
       change = 'changed' AND b.title != p.title AS title_changed
FROM published_rows p FULL JOIN load_saved_state b USING (shop_id, item_id)
WHERE shop_id IN (SELECT shop_id FROM publishing_shops)
  AND (change != 'changed' OR price_changed OR stock_changed OR title_changed)
