SELECT shop_id, group_id,
       list({'id': item_id, 'available': available, 'status': status, 'title': title} ORDER BY item_id) AS variants
FROM latest_patches GROUP BY ALL
