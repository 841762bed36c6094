SELECT order_date, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(line_total_usd) AS revenue
FROM mart GROUP BY order_date
