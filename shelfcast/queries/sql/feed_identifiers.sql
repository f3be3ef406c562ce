SELECT fetch_seq,
       clamped(number, 100) AS item_id,
       coalesce(id_number(product.id), number) AS group_id,
       coalesce(address || if(contains(address, '?'), '&', '?') || 'variant=' || number
                        || regexp_extract(store_url, '(?s)#.*'), store_url) AS url,
       if(is_gtin(code), code, NULL) AS gtin,
       if(gtin IS NULL, clamped(part, 70), NULL) AS mpn
FROM (SELECT *, id_number(id) AS number, bare_barcode(barcode) AS code, tidy(sku) AS part,
             tidy(product.online_store_url) AS store_url, split_part(store_url, '#', 1) AS address
      FROM product_variants)
