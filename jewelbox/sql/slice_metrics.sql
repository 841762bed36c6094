WITH a AS (SELECT max(order_date) AS as_of FROM mart WHERE order_date <= DATE '2025-06-30')
SELECT category, customer_country, sum(line_total_usd) AS revenue,
       count(DISTINCT order_id) AS orders,
       sum(line_total_usd)::DOUBLE / count(DISTINCT order_id) AS aov,
       sum(quantity) AS units, avg(price_usd::DOUBLE) AS avg_price_usd
FROM mart, a
WHERE order_date > a.as_of - INTERVAL 12 MONTH AND order_date <= a.as_of
GROUP BY category, customer_country
