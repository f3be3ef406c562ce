WITH counted AS (
    SELECT shop_id, min_rows, max_reject_ratio, count(outcome) AS total,
           count(*) FILTER (outcome = 'written') AS written, count(*) FILTER (outcome = 'skipped') AS skipped,
           count(*) FILTER (outcome = 'invalid') AS invalid, count(*) FILTER (outcome = 'duplicate') AS duplicates
    FROM running_shops LEFT JOIN variant_outcomes USING (shop_id)
    GROUP BY ALL
)
SELECT shop_id, total, written, skipped, invalid, duplicates,
       if(total = 0, 0, (total - written) / total) AS reject_ratio,
       if(total IS NULL, 'bad_config', verdict_of(written, total)) AS verdict,
       CASE verdict WHEN 'ok' THEN 0 WHEN 'bad_config' THEN 2 ELSE 3 END AS exit_code
FROM (SELECT shop_id FROM shop_configs) LEFT JOIN counted USING (shop_id)
