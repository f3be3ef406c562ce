SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY rejects DESC, first_seq)::INT AS rank
FROM (SELECT shop_id, reason, outcome, count(*) AS rejects, min(fetch_seq) AS first_seq
      FROM variant_outcomes WHERE outcome != 'written' GROUP BY ALL)
