WITH rules AS (
    SELECT shop_id, field, length_limit, arg_max(entry.source, place) AS source
    FROM (SELECT shop_id, unnest(metafields) AS entry, generate_subscripts(metafields, 1) AS place FROM shop_configs)
    JOIN text_fields ON field = entry.feed_field
    GROUP BY ALL
    HAVING contains(arg_max_null(entry.source, place), '.')
), found AS (
    SELECT fetch_seq, field, shop_id, length_limit,
           [one.value FOR one IN product.metafields
            IF one.namespace = split_part(source, '.', 1) AND one.key = source[strpos(source, '.') + 1:]][1] AS raw,
           tidy(raw) AS kept
    FROM product_variants JOIN rules USING (shop_id)
)
SELECT fetch_seq, field AS feed_field, shop_id, clamped(kept, length_limit) AS value FROM found WHERE raw != ''
