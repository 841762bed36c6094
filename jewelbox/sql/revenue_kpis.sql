SELECT count(DISTINCT order_id) AS total_orders, sum(line_total_usd) AS total_revenue_usd,
       CASE WHEN count(DISTINCT order_id) > 0
            THEN sum(line_total_usd)::DOUBLE / count(DISTINCT order_id) END AS avg_order_value,
       sum(quantity) AS total_units_sold
FROM paid
