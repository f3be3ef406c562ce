SELECT fetch_seq,
       if(paid > 0, round(if(listed > paid, listed, paid)::DECIMAL(38, 18), 2) || ' ' || currency, NULL) AS price,
       if(paid > 0 AND listed > paid, round(paid, 2) || ' ' || currency, NULL) AS sale_price
FROM (SELECT fetch_seq, currency, amount_of(price) AS paid, amount_of(compare_at_price) AS listed
      FROM product_variants JOIN shop_settings USING (shop_id))
