SELECT COALESCE(sum(line_total_usd) FILTER (WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'), 0)::DECIMAL(38,9) AS current_revenue,
       COALESCE(sum(line_total_usd) FILTER (WHERE order_date BETWEEN DATE '2024-07-04' AND DATE '2024-12-31'), 0)::DECIMAL(38,9) AS previous_revenue,
       CASE WHEN COALESCE(sum(line_total_usd) FILTER (WHERE order_date BETWEEN DATE '2024-07-04' AND DATE '2024-12-31'), 0) <> 0
            THEN (COALESCE(sum(line_total_usd) FILTER (WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'), 0)
                  - sum(line_total_usd) FILTER (WHERE order_date BETWEEN DATE '2024-07-04' AND DATE '2024-12-31'))::DOUBLE * 100
                 / (sum(line_total_usd) FILTER (WHERE order_date BETWEEN DATE '2024-07-04' AND DATE '2024-12-31'))::DOUBLE END
           AS change_pct
FROM paid
