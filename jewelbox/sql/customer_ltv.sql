SELECT user_id, customer_first_order_date, customer_lifetime_orders,
       count(DISTINCT order_id) AS orders_in_dataset, sum(line_total_usd) AS total_revenue,
       round(sum(line_total_usd) / count(DISTINCT order_id), 2)::DOUBLE AS avg_order_value,
       min(order_date) AS first_order, max(order_date) AS last_order,
       date_diff('day', min(order_date), max(order_date))::BIGINT AS customer_lifespan_days
FROM paid GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, user_id NULLS LAST,
         customer_first_order_date NULLS LAST, customer_lifetime_orders NULLS LAST
LIMIT 50
