SELECT * EXCLUDE (first_item), (dense_rank() OVER (PARTITION BY shop_id ORDER BY first_item) - 1) // 500 AS chunk_no
FROM (SELECT shop_id, item_id, group_id, availability AS status, availability != 'out_of_stock' AS available,
             if(delta_include_title, title, NULL) AS title, min(item_id) OVER (PARTITION BY shop_id, group_id) AS first_item
      FROM dry_run_preview JOIN published_rows USING (shop_id, item_id) JOIN shop_configs USING (shop_id)
      WHERE (stock_changed OR title_changed AND delta_include_title) AND group_id IS NOT NULL AND availability != 'unknown')
