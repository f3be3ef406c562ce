-- Each variant's title before it is clamped.
SELECT fetch_seq,
       CASE WHEN lower(tidy(title)) != 'default title' AND coalesce(product.variants_count.count, 2) > 1
            THEN concat(trimmed(product.title), ' - ', trimmed(title))
            ELSE tidy(product.title) END AS full_title
FROM product_variants
