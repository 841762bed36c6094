WITH o AS (
    SELECT user_id, order_id, min(order_date) AS order_date, min(event_ts) AS first_event_ts
    FROM staged WHERE user_id IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_date NULLS LAST, order_id)
          AS order_number
FROM o
