WITH checked AS (
    SELECT shop_id,
           CASE
               WHEN (tidy(shop_domain) || tidy(seller_name) || tidy(seller_url) || tidy(return_policy)) IS NULL THEN 'missing'
               WHEN output_format NOT IN ('jsonl.gz', 'csv.gz', 'tsv.gz', 'parquet') THEN 'format'
               WHEN NOT ends_with(remote_filename, '.' || output_format) THEN 'filename'
               WHEN is_eligible_checkout
                    AND (NOT is_eligible_search OR (tidy(seller_privacy_policy) || tidy(seller_tos)) IS NULL) THEN 'checkout'
               WHEN is_bad_url(seller_url) OR is_bad_url(return_policy)
                    OR is_bad_url(seller_privacy_policy) OR is_bad_url(seller_tos) THEN 'url'
               WHEN oversell_availability NOT IN ('in_stock', 'backorder', 'pre_order')
                    OR condition NOT IN ('', 'new', 'refurbished', 'used')
                    OR age_group NOT IN ('', 'newborn', 'infant', 'toddler', 'kids', 'adult') THEN 'enum'
               WHEN coalesce(amount_of(min_price), -1) < 0 OR page_size NOT BETWEEN 1 AND 250
                    OR shard_count NOT BETWEEN 1 AND 64 OR max_reject_ratio NOT BETWEEN 0 AND 1
                    OR max_reject_ratio::TEXT = 'nan' THEN 'range'
               WHEN len(target_countries) = 0
                    OR NOT list_bool_and(
                        [regexp_full_match(code, '[A-Z]{2}') FOR code IN target_countries || [store_country]])
                   THEN 'country'
               WHEN shop_id IN (
                   SELECT shop_id
                   FROM (SELECT shop_id, unnest(metafields) AS entry FROM shop_configs)
                   WHERE entry IS NOT NULL AND (
                       (entry.feed_field IN (SELECT field FROM text_fields) OR entry.feed_field
                           IN ('variant_dict', 'return_deadline_in_days', 'age_restriction', 'target_countries'))
                       AND regexp_full_match(entry.source, '[A-Za-z0-9_-]{1,64}\.[A-Za-z0-9_.-]{1,64}')) IS NOT TRUE
               ) THEN 'metafield'
               WHEN NOT regexp_full_match(currency, '[A-Z]{3}') THEN 'currency'
           END AS problem
    FROM shop_settings
)
SELECT *, if(problem IS NULL, 0, 2) AS exit_code FROM checked
