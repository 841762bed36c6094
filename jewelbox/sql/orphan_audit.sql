WITH flagged AS (
    SELECT s.*, s.product_id NOT IN (SELECT product_id FROM stage_products WHERE product_id <> -1)
               AS orphan
    FROM staged s
)
SELECT count(DISTINCT order_id) FILTER (WHERE orphan) AS orphan_orders,
       count(*) FILTER (WHERE orphan) AS orphan_lines,
       count(DISTINCT order_id) AS total_orders, count(*) AS total_lines
FROM flagged
