SELECT record_id, shop_id, item_id, problems,
       CASE WHEN problems > 0 THEN 'invalid' WHEN record_id = first_id THEN 'written' ELSE 'duplicate' END AS outcome,
       if(problems = 0, first_id, NULL) AS kept_record_id
FROM (SELECT *, min(record_id) FILTER (problems = 0) OVER (PARTITION BY shop_id, item_id) AS first_id
      FROM (SELECT record_id, r.shop_id, item_id, count(rule)::INT AS problems
            FROM feed_records r
            LEFT JOIN (SELECT * FROM spec_value_problems UNION ALL SELECT * FROM spec_shape_problems) USING (record_id)
            GROUP BY ALL))
