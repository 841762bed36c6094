WITH seen AS (
    SELECT DISTINCT mongo_id, device_id, time_stamp, collection, order_id,
           regexp_extract(referrer_url, '^https?://([^/?#:]*)', 1) AS host
    FROM tracking_events
    WHERE device_id IS NOT NULL AND time_stamp >= epoch(TIMESTAMP '2020-01-01')
      AND time_stamp < epoch(TIMESTAMP '2030-12-31')
),
own AS (SELECT DISTINCT regexp_extract(current_url, '^https?://([^/?#:]*)', 1) AS host
        FROM tracking_events WHERE current_url IS NOT NULL),
sold AS (SELECT mongo_id, sum(line_total_usd) AS revenue
         FROM (SELECT DISTINCT mongo_id, cart_position, line_total_usd FROM fact) GROUP BY mongo_id),
opened AS (
    SELECT *, COALESCE(time_stamp - lag(time_stamp) OVER (PARTITION BY device_id ORDER BY time_stamp, mongo_id) > 1800,
                       TRUE) AS opens
    FROM seen LEFT JOIN sold USING (mongo_id)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY device_id ORDER BY time_stamp, mongo_id
                                    ROWS UNBOUNDED PRECEDING) AS session,
           list_position(['view_product_detail', 'select_product_option', 'add_to_cart_action', 'checkout',
                          'checkout_success'], collection) AS step
    FROM opened
),
grouped AS (
    SELECT device_id, min(time_stamp) AS started, max(time_stamp) AS ended, count(*) AS events,
           arg_min(COALESCE(host, ''), (time_stamp, mongo_id)) AS host, max(step) AS step,
           count(DISTINCT order_id) FILTER (WHERE collection = 'checkout_success') AS orders,
           COALESCE(sum(revenue), 0)::DECIMAL(38,9) AS revenue
    FROM numbered GROUP BY device_id, session
)
SELECT device_id, make_timestamp(started * 1000000) AS session_start, make_timestamp(ended * 1000000) AS session_end,
       events, CASE WHEN host <> '' AND host NOT IN (SELECT host FROM own) THEN host END AS entry_source,
       CASE WHEN step > 0 THEN ['view_product_detail', 'select_product_option', 'add_to_cart_action', 'checkout',
                                'checkout_success'][step] END AS furthest_step,
       orders, revenue
FROM grouped
