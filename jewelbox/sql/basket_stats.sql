WITH o AS (SELECT order_id, count(*) AS n FROM mart WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT COALESCE(sum(n), 0)::BIGINT AS total_line_items, count(*) AS distinct_orders,
       round(sum(n)::DECIMAL(38,9) / count(*), 2)::DOUBLE AS avg_items_per_order,
       max(n) AS max_items_in_single_order
FROM o
