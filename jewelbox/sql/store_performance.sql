SELECT store_country, store_name, count(DISTINCT order_id) AS orders,
       sum(line_total_usd) AS revenue,
       round(sum(line_total_usd) / count(DISTINCT order_id), 2)::DOUBLE AS aov,
       count(DISTINCT user_id) AS unique_customers
FROM paid GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, store_country NULLS LAST, store_name NULLS LAST
