WITH parsed AS (
    SELECT line_id, shop_id, tidy(line) AS text, if(is_json_object(text), text, NULL)::JSON AS object FROM export_lines
), sorted AS (
    SELECT line_id, shop_id,
           CASE WHEN text IS NULL THEN 'blank' WHEN object IS NULL THEN 'corrupt'
                WHEN contains(object ->> 'id', 'ProductVariant/') THEN 'variant' ELSE 'child' END AS kind,
           if(kind = 'variant', object, NULL) AS v
    FROM parsed
)
SELECT line_id, shop_id, kind, v ->> 'id' AS id, v ->> 'title' AS title, v ->> 'price' AS price,
       try_cast(v ->> 'availableForSale' AS BOOLEAN) AS available_for_sale,
       try_cast(v ->> 'inventoryQuantity' AS INT) AS inventory_quantity,
       v ->> '$.product.id' AS product_id, v ->> '$.product.title' AS product_title,
       try_cast(v ->> '$.inventoryItem.measurement.weight.value' AS DOUBLE) AS weight,
       len([one FOR one IN json_type(v, '$.selectedOptions[*]') IF one != 'NULL'])::INT AS option_count
FROM sorted
