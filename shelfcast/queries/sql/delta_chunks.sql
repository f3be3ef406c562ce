WITH products AS (
    SELECT shop_id, group_id, count(*) AS variants, row_number() OVER (PARTITION BY shop_id ORDER BY min(item_id)) AS place,
           '{"id": ' || json_text(group_id) || ', "variants": [' || string_agg(
               concat('{"availability": {"available": ', available, ', "status": "', status, '"}, "id": ',
                      json_text(item_id), ', "title": ' || json_text(title), '}'), ', ' ORDER BY item_id) || ']}' AS product
    FROM latest_patches GROUP BY shop_id, group_id
)
SELECT shop_id, (place - 1) // 500 AS chunk_no, count(*)::INT AS products, sum(variants)::BIGINT AS variants,
       arg_min(group_id, place) AS first_group_id, arg_max(group_id, place) AS last_group_id,
       sha256('{"products": [' || string_agg(product, ', ' ORDER BY place) || ']}')[1:32] AS idempotency_key
FROM products GROUP BY shop_id, chunk_no
