SELECT customer_country, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers,
       sum(line_total_usd) AS revenue,
       round(sum(line_total_usd) / count(DISTINCT order_id), 2)::DOUBLE AS aov,
       round(sum(line_total_usd) * 100 / sum(sum(line_total_usd)) OVER (), 2)::DOUBLE
           AS revenue_share_pct
FROM paid GROUP BY customer_country
ORDER BY revenue DESC NULLS LAST, customer_country NULLS LAST LIMIT 20
