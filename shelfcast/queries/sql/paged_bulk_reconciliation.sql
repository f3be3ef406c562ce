WITH bulk AS (
    SELECT *, id_number(id) AS item_id FROM read_bulk_export WHERE item_id IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY shop_id, item_id)
)
SELECT shop_id, item_id,
       CASE WHEN b.item_id IS NULL THEN 'only_paged' WHEN p.item_id IS NULL THEN 'only_bulk' ELSE 'differs' END AS status,
       status = 'differs' AND amount_of(p.price) IS DISTINCT FROM amount_of(b.price) AS price_differs,
       status = 'differs' AND (p.available_for_sale IS TRUE) != (b.available_for_sale IS TRUE) AS sale_flag_differs
FROM first_fetched p FULL JOIN bulk b USING (shop_id, item_id)
WHERE shop_id IN (SELECT shop_id FROM export_lines) AND (status != 'differs' OR price_differs OR sale_flag_differs)
