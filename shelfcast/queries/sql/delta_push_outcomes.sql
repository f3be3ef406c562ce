WITH answers AS (
    SELECT *, if(is_json_object(body), body, NULL)::JSON AS said
    FROM delta_responses
    QUALIFY row_number() OVER (PARTITION BY shop_id, push_id, chunk_no ORDER BY attempt DESC) = 1
), heard AS (
    SELECT *, min(chunk_no) FILTER (http_status IS DISTINCT FROM 200) OVER (PARTITION BY shop_id, push_id) AS stop_chunk,
           coalesce(http_status = 200 AND (said -> 'accepted')::TEXT = 'true', false) AS accepted,
           nullif(if(json_type(said, '$.error') = 'OBJECT',
                     coalesce(nullif(said ->> '$.error.code', ''), said ->> '$.error.type'), said ->> 'code'), '') AS code
    FROM answers
    QUALIFY stop_chunk IS NULL OR chunk_no <= stop_chunk
), marked AS (
    SELECT *, coalesce(http_status = 403 AND code IN ('product_feed_api_disabled', 'product_feed_delta_api_disabled'), false)
                  AS disabled
    FROM heard
)
SELECT shop_id, push_id,
       CASE WHEN bool_or(disabled) THEN 'skipped' WHEN bool_and(accepted) THEN 'ok' ELSE 'failed' END AS outcome,
       count(*) FILTER (accepted) AS chunks, coalesce(sum(variant_count) FILTER (accepted), 0)::BIGINT AS variants,
       count(*) FILTER (NOT accepted AND NOT disabled) AS errors, stop_chunk,
       any_value(code) FILTER (chunk_no = stop_chunk) AS stop_code
FROM marked GROUP BY ALL
