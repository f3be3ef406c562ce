-- Each shop's settings with their defaults.
SELECT * REPLACE (
           coalesce(is_eligible_search, true) AS is_eligible_search,
           coalesce(is_eligible_checkout, false) AS is_eligible_checkout,
           coalesce(is_ads_eligible, true) AS is_ads_eligible,
           coalesce(accepts_returns, true) AS accepts_returns,
           coalesce(return_deadline_in_days, 30) AS return_deadline_in_days,
           [upper(trimmed(code)) FOR code IN coalesce(target_countries, ['US']) IF trimmed(code) != ''] AS target_countries,
           coalesce(upper(trimmed(store_country)), 'US') AS store_country,
           coalesce(condition, 'new') AS condition,
           coalesce(min_price, '0') AS min_price,
           coalesce(oversell_availability, 'backorder') AS oversell_availability,
           coalesce(output_format, 'jsonl.gz') AS output_format,
           coalesce(remote_filename, 'products.jsonl.gz') AS remote_filename,
           coalesce(shard_count, 1) AS shard_count,
           coalesce(min_rows, 1) AS min_rows,
           coalesce(max_reject_ratio, 0.35) AS max_reject_ratio),
       upper(coalesce(tidy(currency_override), currency_code)) AS currency
FROM shop_configs
