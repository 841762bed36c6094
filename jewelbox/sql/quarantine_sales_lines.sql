SELECT mongo_id, order_id, cart_position::INTEGER AS cart_position,
       raw_product_id AS product_id, raw_price AS price, raw_amount AS amount,
       raw_currency AS currency, reason
FROM judged_lines WHERE reason IS NOT NULL
