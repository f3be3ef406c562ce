SELECT shop_id, written,
       total_all, if(total_all = 0, 0, (total_all - written) / total_all) AS ratio_all,
       verdict_of(written, total_all) AS verdict_all,
       total_active, if(total_active = 0, 0, (total_active - written) / total_active) AS ratio_active,
       verdict_of(written, total_active) AS verdict_active
FROM (SELECT s.shop_id, min_rows, max_reject_ratio, count(*) FILTER (outcome = 'written') AS written,
             count(outcome) AS total_all, count(*) FILTER (upper(product.status) = 'ACTIVE') AS total_active
      FROM running_shops s LEFT JOIN variant_outcomes USING (shop_id) LEFT JOIN product_variants USING (fetch_seq)
      GROUP BY ALL)
