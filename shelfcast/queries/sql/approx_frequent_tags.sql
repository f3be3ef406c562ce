SELECT tag, count(DISTINCT fetch_seq) AS variants
FROM (SELECT fetch_seq, unnest([lower(tidy(raw)) FOR raw IN product.tags]) AS tag FROM product_variants)
WHERE tag IS NOT NULL
GROUP BY tag
HAVING variants >= 0.005 * (SELECT count(*) FROM product_variants)
