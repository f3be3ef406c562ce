-- Each distinct reading with the number of its variant.
SELECT DISTINCT * REPLACE (in_utc(observed_at) AS observed_at, in_utc(received_at) AS received_at),
       id_number(variant_id) AS item_id, coalesce(available_for_sale, false) AS for_sale
FROM variant_updates
