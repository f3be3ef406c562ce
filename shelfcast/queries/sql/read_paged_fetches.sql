WITH RECURSIVE pages AS (
    SELECT shop_id, fetch_id, call_id, request_cursor,
           coalesce((answer -> '$.data.productVariants.pageInfo.hasNextPage')::TEXT = 'true', false) AS goes_on,
           answer ->> '$.data.productVariants.pageInfo.endCursor' AS end_cursor,
           [node FOR node IN json_extract(answer, '$.data.productVariants.nodes[*]') IF json_type(node) != 'NULL'] AS nodes
    FROM (SELECT *, if(is_json_object(body), body, NULL)::JSON AS answer FROM api_pages)
    WHERE json_type(answer, '$.data.productVariants.pageInfo') = 'OBJECT'
      AND coalesce(answer ->> 'errors', '') IN ('', '[]', '{}')
    QUALIFY call_id = min(call_id) OVER (PARTITION BY shop_id, fetch_id, request_cursor)
), walk AS (
    SELECT *, [call_id] AS visited FROM pages WHERE request_cursor IS NULL
    UNION ALL
    SELECT p.*, list_append(w.visited, p.call_id)
    FROM walk w JOIN pages p
      ON p.shop_id = w.shop_id AND p.fetch_id = w.fetch_id AND p.request_cursor IS NOT DISTINCT FROM w.end_cursor
    WHERE w.goes_on AND NOT list_contains(w.visited, p.call_id)
)
SELECT shop_id, fetch_id, row_number() OVER (PARTITION BY shop_id, fetch_id ORDER BY page_no, place) AS position,
       page_no, call_id, node ->> 'id' AS id, node ->> 'price' AS price
FROM (SELECT shop_id, fetch_id, call_id, len(visited) AS page_no,
             unnest(nodes) AS node, generate_subscripts(nodes, 1) AS place
      FROM walk SEMI JOIN (SELECT * FROM walk WHERE NOT goes_on) USING (shop_id, fetch_id))
