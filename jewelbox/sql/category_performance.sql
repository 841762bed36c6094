SELECT category, count(DISTINCT product_id) AS products_in_category,
       count(DISTINCT order_id) AS orders, sum(quantity) AS units_sold,
       sum(line_total_usd) AS revenue,
       round(sum(line_total_usd) / count(line_total_usd), 2)::DOUBLE AS avg_transaction_value
FROM paid_known GROUP BY category ORDER BY revenue DESC NULLS LAST, category NULLS LAST
