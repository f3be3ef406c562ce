SELECT *, if(fetched < declared, 'missing_variants', 'extra_variants') AS status
FROM (SELECT shop_id, id_number(product.id) AS group_id, arg_min(product.variants_count.count, fetch_seq) AS declared,
             count(DISTINCT id_number(id)) AS fetched, count(*) - count(id_number(id)) AS unreadable
      FROM product_variants WHERE group_id IS NOT NULL GROUP BY ALL)
WHERE fetched != declared
