SELECT order_id, count(DISTINCT mongo_id) AS events, count(*) AS rows,
       min(make_timestamp(time_stamp * 1000000)) AS first_ts,
       max(make_timestamp(time_stamp * 1000000)) AS last_ts
FROM tracking_events
WHERE collection = 'checkout_success' AND order_id IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT mongo_id) >= 2
