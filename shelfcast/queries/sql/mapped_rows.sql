-- The feed row of each eligible variant. The title stands in for the description, which needs an HTML decoder.
SELECT fetch_seq, shop_id,
       if('is_eligible_search' IN o, o['is_eligible_search'], is_eligible_search) AS is_eligible_search,
       if('is_eligible_checkout' IN o, o['is_eligible_checkout'], is_eligible_checkout) AS is_eligible_checkout,
       if('is_ads_eligible' IN o, o['is_ads_eligible'], is_ads_eligible) AS is_ads_eligible,
       if('item_id' IN o, o['item_id'], item_id) AS item_id,
       if('gtin' IN o, o['gtin'], gtin) AS gtin,
       if('mpn' IN o, o['mpn'], mpn) AS mpn,
       if('title' IN o, o['title'], title) AS title,
       if('description' IN o, o['description'], t.title) AS description,
       if('url' IN o, o['url'], url) AS url,
       if('brand' IN o, o['brand'], brand) AS brand,
       if('condition' IN o, o['condition'], condition) AS condition,
       if('product_category' IN o, o['product_category'], product_category) AS product_category,
       if('material' IN o, o['material'], material) AS material,
       if('weight' IN o, o['weight'], weight) AS weight,
       if('item_weight_unit' IN o, o['item_weight_unit'], item_weight_unit) AS item_weight_unit,
       if('age_group' IN o, o['age_group'], age_group) AS age_group,
       if('gender' IN o, o['gender'], gender) AS gender,
       if('image_url' IN o, o['image_url'], image_url) AS image_url,
       if('additional_image_urls' IN o, o['additional_image_urls'], additional_image_urls) AS additional_image_urls,
       if('price' IN o, o['price'], price) AS price,
       if('sale_price' IN o, o['sale_price'], sale_price) AS sale_price,
       if('availability' IN o, o['availability'], availability) AS availability,
       if('availability_date' IN o, o['availability_date'], availability_date) AS availability_date,
       if('group_id' IN o, o['group_id'], group_id) AS group_id,
       if('listing_has_variations' IN o, o['listing_has_variations'], listing_has_variations) AS listing_has_variations,
       variant_dict,
       if('item_group_title' IN o, o['item_group_title'], item_group_title) AS item_group_title,
       if('color' IN o, o['color'], color) AS color,
       if('size' IN o, o['size'], size) AS size,
       if('size_system' IN o, o['size_system'], size_system) AS size_system,
       if('is_digital' IN o, o['is_digital'], is_digital) AS is_digital,
       if('seller_name' IN o, o['seller_name'], seller_name) AS seller_name,
       if('seller_url' IN o, o['seller_url'], seller_url) AS seller_url,
       if('seller_privacy_policy' IN o, o['seller_privacy_policy'], seller_privacy_policy) AS seller_privacy_policy,
       if('seller_tos' IN o, o['seller_tos'], seller_tos) AS seller_tos,
       if('accepts_returns' IN o, o['accepts_returns'], accepts_returns) AS accepts_returns,
       return_deadline_in_days,
       if('return_policy' IN o, o['return_policy'], return_policy) AS return_policy,
       if('review_count' IN o, o['review_count'], NULL) AS review_count,
       if('star_rating' IN o, o['star_rating'], NULL) AS star_rating,
       age_restriction,
       if('warning' IN o, o['warning'], warning) AS warning,
       target_countries,
       if('store_country' IN o, o['store_country'], store_country) AS store_country
FROM variant_skip_reasons
JOIN feed_identifiers USING (fetch_seq)
JOIN feed_prices USING (fetch_seq)
JOIN feed_availability USING (fetch_seq)
JOIN feed_titles t USING (fetch_seq)
JOIN feed_images USING (fetch_seq)
JOIN feed_options USING (fetch_seq)
JOIN feed_shipping USING (fetch_seq)
JOIN feed_seller_fields USING (fetch_seq)
LEFT JOIN (SELECT fetch_seq, map(list(feed_field), list(value)) AS o FROM metafield_overrides GROUP BY ALL) USING (fetch_seq)
WHERE reason IS NULL
