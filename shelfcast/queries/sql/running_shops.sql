-- The settings of the shops that pass the check.
SELECT * FROM shop_settings WHERE shop_id IN (SELECT shop_id FROM config_check WHERE problem IS NULL)
