-- The feed fields that hold text, with their length limits.
SELECT column_name AS field,
       MAP {'item_id': 100, 'mpn': 70, 'title': 150, 'description': 5000, 'brand': 70, 'material': 100,
            'item_group_title': 150, 'color': 40, 'size': 20, 'seller_name': 70}[column_name] AS length_limit
FROM (DESCRIBE SELECT * FROM feed_records)
WHERE column_type = 'VARCHAR'
