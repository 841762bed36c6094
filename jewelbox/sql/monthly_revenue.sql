SELECT order_year, order_month, order_month_name, count(DISTINCT order_id) AS orders,
       sum(line_total_usd) AS revenue,
       sum(line_total_usd)::DOUBLE / count(DISTINCT order_id) AS aov
FROM paid GROUP BY ALL
ORDER BY order_year NULLS LAST, order_month NULLS LAST, order_month_name NULLS LAST
