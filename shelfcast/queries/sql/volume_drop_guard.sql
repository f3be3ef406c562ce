WITH RECURSIVE walk AS (
    SELECT shop_id, saved_at, snapshot_no, items, NULL::BIGINT AS reference_items, true AS accepted
    FROM snapshot_list WHERE snapshot_no = 1
    UNION ALL
    SELECT s.shop_id, s.saved_at, s.snapshot_no, s.items, if(w.accepted, w.items, w.reference_items) AS last_good,
           s.items >= 0.65 * last_good
    FROM walk w JOIN snapshot_list s ON s.shop_id = w.shop_id AND s.snapshot_no = w.snapshot_no + 1
)
SELECT shop_id, saved_at, items, reference_items, (reference_items - items) / reference_items AS drop_ratio, accepted
FROM walk
