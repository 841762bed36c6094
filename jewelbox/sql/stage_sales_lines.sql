SELECT mongo_id, order_id, device_id, user_id, email, ip_address, product_id, store_id,
       price_original, quantity, currency_code, is_paypal, event_ts, order_date, user_agent,
       event_collection, current_url, referrer_url
FROM staged
