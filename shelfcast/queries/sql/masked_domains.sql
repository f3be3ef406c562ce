-- Each shop's domain as it may be shown.
SELECT shop_id, shop_domain,
       if(length(head) <= 4, head[1:1] || '***', head[1:2] || '***' || head[-2:])
           || if(tail = '', '', '.' || tail) AS masked_domain
FROM (SELECT *, split_part(shop_domain, '.', 1) AS head, shop_domain[length(head) + 2:] AS tail FROM shop_configs)
WHERE shop_domain != ''
