SELECT shop_id, item_id, coalesce(arg_min(reason, fetch_seq), 'not_fetched') AS cause, min(fetch_seq) AS fetch_seq,
       title AS last_title, availability AS last_availability, verdict != 'ok' AS held_back
FROM load_saved_state JOIN snapshot_guards USING (shop_id) LEFT JOIN variant_outcomes USING (shop_id, item_id)
WHERE verdict != 'bad_config'
GROUP BY ALL
HAVING count(*) FILTER (outcome = 'written') = 0
