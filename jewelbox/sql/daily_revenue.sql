SELECT order_date, sum(line_total_usd) AS revenue, count(DISTINCT order_id) AS orders
FROM paid WHERE order_date IS NOT NULL GROUP BY order_date
