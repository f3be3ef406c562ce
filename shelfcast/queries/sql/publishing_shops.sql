-- The shops whose snapshot passes the guards.
SELECT shop_id FROM snapshot_guards WHERE verdict = 'ok'
