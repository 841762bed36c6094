WITH s AS (
    SELECT mongo_id, order_id, device_id, user_id, email, ip_address, product_id, store_id,
           price_original, quantity, currency_code, is_paypal, event_ts, order_date, user_agent,
           event_collection, current_url, referrer_url
    FROM staged
),
c AS (
    SELECT unnest(['mongo_id', 'order_id', 'device_id', 'user_id', 'email', 'ip_address',
                   'product_id', 'store_id', 'price_original', 'quantity', 'currency_code',
                   'is_paypal', 'event_ts', 'order_date', 'user_agent', 'event_collection',
                   'current_url', 'referrer_url']) AS column_name,
           unnest([count(mongo_id), count(order_id), count(device_id), count(user_id),
                   count(email), count(ip_address), count(product_id), count(store_id),
                   count(price_original), count(quantity), count(currency_code),
                   count(is_paypal), count(event_ts), count(order_date), count(user_agent),
                   count(event_collection), count(current_url), count(referrer_url)])
               AS non_null_rows,
           count(*) AS total_rows
    FROM s
)
SELECT column_name, non_null_rows, total_rows,
       CASE WHEN total_rows > 0 THEN non_null_rows::DOUBLE / total_rows END AS non_null_share
FROM c
