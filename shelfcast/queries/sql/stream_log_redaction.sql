SELECT in_utc(logged_at)::DATE AS log_date, count(*) AS messages, count(*) FILTER (hits > 0) AS leaking,
       sum(hits)::BIGINT AS hits, count(DISTINCT shop_id) FILTER (hits > 0) AS leaking_shops,
       coalesce(sum(length(r.message)), 0)::BIGINT AS stored_chars
FROM log_messages JOIN redact_secrets r USING (log_id) GROUP BY log_date
