SELECT l.*, (l.availability, l.price, l.sale_price, l.title)
            IS DISTINCT FROM (n.availability, n.price, n.sale_price, n.title) AS stale
FROM (SELECT shop_id, item_id, coalesce(status, availability) AS availability, price, sale_price,
             coalesce(p.title, o.title) AS title, status IS NOT NULL AS patched
      FROM snapshot_items o LEFT JOIN latest_patches p USING (shop_id, item_id)
      WHERE age = 1) l
LEFT JOIN (SELECT * FROM snapshot_items WHERE age = 0) n USING (shop_id, item_id)
