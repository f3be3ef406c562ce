SELECT shop_id, coalesce(lower(trimmed(product.vendor)), '') AS vendor, count(*) AS variants,
       count(*) FILTER (coalesce(code, '') = '') AS absent,
       count(*) FILTER (regexp_matches(code, '[^0-9]')) AS not_digits,
       count(*) FILTER (regexp_full_match(code, '[0-9]+') AND length(code) NOT IN (8, 12, 13, 14)) AS bad_length,
       count(*) FILTER (regexp_full_match(code, '[0-9]{8}|[0-9]{12,14}') AND NOT is_gtin(code)) AS bad_check,
       count(*) FILTER (is_gtin(code)) AS valid,
       count(*) FILTER (NOT is_gtin(code) AND tidy(sku) IS NULL) AS no_identifier
FROM first_fetched GROUP BY ALL
