SELECT day_of_week, day_name, is_weekend, count(DISTINCT order_id) AS orders,
       sum(line_total_usd) AS revenue,
       sum(line_total_usd)::DOUBLE / count(DISTINCT order_id) AS aov
FROM paid GROUP BY ALL
