SELECT product_name, category, collection, count(DISTINCT order_id) AS orders,
       sum(quantity) AS units_sold, sum(line_total_usd) AS revenue,
       round(sum(line_total_usd) / sum(quantity), 2)::DOUBLE AS avg_unit_price
FROM paid_known GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, product_name NULLS LAST, category NULLS LAST,
         collection NULLS LAST
LIMIT 20
