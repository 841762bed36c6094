SELECT sales_order_item_key, date_key, product_key, user_id, store_id, location_key, order_id,
       ip_address, order_date, quantity, price_original, currency_code, price_usd,
       line_total_usd, is_paypal, event_ts
FROM fact
