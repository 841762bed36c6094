SELECT count(DISTINCT order_id) FILTER (WHERE is_unknown_product) AS orders_with_unknown_products,
       sum(line_total_usd) FILTER (WHERE is_unknown_product) AS revenue_from_unknown_products,
       CASE WHEN count(*) > 0 THEN round(count(DISTINCT order_id) FILTER (WHERE is_unknown_product)
            * 100.0 / count(DISTINCT order_id), 2)::DOUBLE END AS pct_of_total_orders
FROM mart
