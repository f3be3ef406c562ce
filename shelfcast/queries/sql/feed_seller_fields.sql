SELECT fetch_seq,
       is_eligible_search::TEXT AS is_eligible_search,
       is_eligible_checkout::TEXT AS is_eligible_checkout,
       is_ads_eligible::TEXT AS is_ads_eligible,
       accepts_returns::TEXT AS accepts_returns,
       clamped(seller_name, 70) AS seller_name, seller_url, return_policy,
       nullif(condition, '') AS condition,
       if(s.is_eligible_checkout, seller_privacy_policy, NULL) AS seller_privacy_policy,
       if(s.is_eligible_checkout, seller_tos, NULL) AS seller_tos,
       if(return_deadline_in_days > 0, return_deadline_in_days, NULL) AS return_deadline_in_days,
       if(age_restriction > 0, age_restriction, NULL) AS age_restriction,
       tidy(age_group) AS age_group, tidy(gender) AS gender, tidy(warning) AS warning,
       store_country, target_countries
FROM product_variants JOIN running_shops s USING (shop_id)
