-- The value formats that the other files use.
CREATE MACRO trimmed(txt) AS
    regexp_replace(txt, '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g');
CREATE MACRO tidy(txt) AS nullif(trimmed(txt), '');
CREATE MACRO clamped(txt, most) AS
    CASE WHEN length(txt) > most
         THEN regexp_replace(left(txt, most - 1), '[\t-\r\x1c-\x20\x85\p{Z}]+$', '') || '…' ELSE txt END;
CREATE MACRO id_number(gid) AS
    CASE WHEN regexp_full_match(gid, '[0-9]+') THEN gid ELSE nullif(regexp_extract(gid, '/([0-9]+)($|[?#])', 1), '') END;
CREATE MACRO amount_of(txt) AS
    CASE WHEN regexp_full_match(trimmed(txt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(trimmed(txt) AS DECIMAL(36, 18)) END;
CREATE MACRO is_money(txt) AS coalesce(regexp_full_match(txt, '[0-9]+\.[0-9]{2} [A-Z]{3}'), false);
CREATE MACRO is_bad_url(txt) AS
    coalesce(txt, '') != '' AND (
        NOT regexp_matches(lower(trimmed(txt)), '^https?://')
        OR regexp_matches(lower(trimmed(txt)), '^https?://[^/:@\t-\r\x1c-\x20\x85\p{Z}]+:[^/@\t-\r\x1c-\x20\x85\p{Z}]+@'));
CREATE MACRO bare_barcode(txt) AS regexp_replace(txt, '[\t-\r\x1c-\x20\x85\p{Z}\-]', '', 'g');
CREATE MACRO is_gtin(txt) AS
    coalesce(length(txt) IN (8, 12, 13, 14) AND regexp_full_match(txt, '[0-9]+') AND list_sum(list_transform(
        string_split(reverse(txt), ''), lambda digit, place: (ascii(digit) - 48) * (3 - place % 2 * 2))) % 10 = 0, false);
CREATE MACRO is_json_object(txt) AS coalesce(json_valid(txt) AND regexp_matches(txt, '^\s*\{'), false);
CREATE MACRO json_text(txt) AS
    '"' || array_to_string(list_transform(string_split(txt, ''),
        lambda letter: if(letter < ' ', lower(to_json(letter)::TEXT), to_json(letter)::TEXT)[2:-2]), '') || '"';
CREATE MACRO in_utc(moment) AS make_timestamp(epoch_us(moment));
CREATE MACRO verdict_of(good_rows, all_rows) AS
    CASE WHEN good_rows = 0 THEN 'empty'
         WHEN good_rows < min_rows THEN 'too_few_rows'
         WHEN (all_rows - good_rows) / all_rows > max_reject_ratio THEN 'too_many_rejects'
         ELSE 'ok' END;
CREATE MACRO availability_of(reading, shop) AS
    CASE WHEN reading.available_for_sale IS NOT TRUE THEN 'out_of_stock'
         WHEN (reading.inventory_policy = 'CONTINUE' AND reading.inventory_quantity <= 0) IS NOT TRUE THEN 'in_stock'
         WHEN shop.oversell_availability = 'in_stock' THEN 'in_stock'
         WHEN shop.oversell_availability = 'pre_order' AND shop.preorder_lead_days > 0 THEN 'pre_order'
         ELSE 'backorder' END;
-- For a feed row, each check as (rule, field, broken).
CREATE MACRO value_checks(feed) AS
    list_transform([
        ('is_eligible_search', feed.is_eligible_search), ('is_eligible_checkout', feed.is_eligible_checkout),
        ('item_id', feed.item_id), ('title', feed.title), ('description', feed.description), ('url', feed.url),
        ('brand', feed.brand), ('image_url', feed.image_url), ('price', feed.price),
        ('availability', feed.availability), ('seller_name', feed.seller_name), ('seller_url', feed.seller_url),
        ('return_policy', feed.return_policy), ('target_countries', nullif(list_count(feed.target_countries), 0)::TEXT),
        ('store_country', feed.store_country)
    ], lambda pair: ('required', pair[1], coalesce(pair[2], '') = '')) || [
        ('availability', 'availability',
         coalesce(feed.availability, '') NOT IN ('in_stock', 'out_of_stock', 'pre_order', 'backorder', 'unknown')),
        ('preorder_date', 'availability_date', feed.availability = 'pre_order' AND coalesce(feed.availability_date, '') = ''),
        ('date_format', 'availability_date', NOT regexp_full_match(feed.availability_date, '([0-9]{4}-[0-9]{2}-[0-9]{2})?')),
        ('price_format', 'price', NOT is_money(feed.price)),
        (CASE WHEN NOT is_money(feed.sale_price) THEN 'sale_format'
              WHEN try_cast(split_part(feed.sale_price, ' ', 1) AS DECIMAL(38, 18)) > amount_of(feed.list_amount)
                  THEN 'sale_above_price'
              WHEN split_part(feed.sale_price, ' ', 2) != regexp_extract(coalesce(feed.price, ''), '^[^ ]* ([^ ]*)$', 1)
                  THEN 'sale_currency'
              WHEN regexp_matches(feed.sale_price, '^0+\.00') THEN 'sale_not_positive' END,
         'sale_price', feed.sale_price != '')];
CREATE MACRO shape_checks(feed) AS [
    ('checkout_search', 'is_eligible_search',
     feed.is_eligible_checkout = 'true' AND feed.is_eligible_search IS DISTINCT FROM 'true'),
    ('checkout_policy', 'seller_privacy_policy',
     feed.is_eligible_checkout = 'true' AND coalesce(feed.seller_privacy_policy, '') = ''),
    ('checkout_policy', 'seller_tos', feed.is_eligible_checkout = 'true' AND coalesce(feed.seller_tos, '') = ''),
    ('url', 'url', is_bad_url(feed.url)),
    ('url', 'image_url', is_bad_url(feed.image_url)),
    ('url', 'seller_url', is_bad_url(feed.seller_url)),
    ('url', 'return_policy', is_bad_url(feed.return_policy)),
    ('url', 'seller_privacy_policy', is_bad_url(feed.seller_privacy_policy)),
    ('url', 'seller_tos', is_bad_url(feed.seller_tos)),
    ('extra_image_url', 'additional_image_urls', list_bool_or(list_transform(
        string_split(feed.additional_image_urls, ','), lambda piece: tidy(piece) IS NOT NULL AND is_bad_url(piece)))),
    ('too_long', 'item_id', length(feed.item_id) > 100),
    ('too_long', 'mpn', length(feed.mpn) > 70),
    ('too_long', 'title', length(feed.title) > 150),
    ('too_long', 'description', length(feed.description) > 5000),
    ('too_long', 'brand', length(feed.brand) > 70),
    ('too_long', 'material', length(feed.material) > 100),
    ('too_long', 'item_group_title', length(feed.item_group_title) > 150),
    ('too_long', 'color', length(feed.color) > 40),
    ('too_long', 'size', length(feed.size) > 20),
    ('too_long', 'seller_name', length(feed.seller_name) > 70),
    ('gtin', 'gtin', feed.gtin != '' AND NOT is_gtin(feed.gtin)),
    ('age_group', 'age_group', feed.age_group NOT IN ('', 'newborn', 'infant', 'toddler', 'kids', 'adult')),
    ('condition', 'condition', feed.condition NOT IN ('', 'new', 'refurbished', 'used'))];
