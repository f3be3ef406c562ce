SELECT log_id, masked_domain,
       coalesce(regexp_replace(message, regexp_escape(shop_domain), replace(masked_domain, '\', '\\'), 'gi'),
                message) AS message
FROM log_messages LEFT JOIN masked_domains USING (shop_id)
