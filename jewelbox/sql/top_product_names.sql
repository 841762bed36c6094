SELECT product_name, sum(line_total_usd) AS revenue
FROM paid_known GROUP BY product_name
ORDER BY revenue DESC NULLS LAST, product_name NULLS LAST LIMIT 10
