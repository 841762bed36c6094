SELECT CASE WHEN is_first_order THEN 'New Customer' ELSE 'Returning Customer' END AS customer_type,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers,
       sum(line_total_usd) AS revenue,
       round(sum(line_total_usd) / count(DISTINCT order_id), 2)::DOUBLE AS aov
FROM paid GROUP BY 1
