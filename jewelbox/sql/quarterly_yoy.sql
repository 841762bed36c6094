WITH q AS (
    SELECT order_year, order_quarter, sum(line_total_usd) AS revenue FROM paid GROUP BY ALL
),
p AS (
    SELECT q.*, (SELECT q2.revenue FROM q q2
                 WHERE q2.order_quarter IS NOT DISTINCT FROM q.order_quarter
                   AND q2.order_year < q.order_year
                 ORDER BY q2.order_year DESC LIMIT 1) AS prev_year_revenue
    FROM q
)
SELECT order_year, order_quarter, revenue, prev_year_revenue,
       CASE WHEN prev_year_revenue IS NOT NULL AND prev_year_revenue <> 0
            THEN round((revenue - prev_year_revenue) * 100 / prev_year_revenue, 2)::DOUBLE END
           AS yoy_growth_pct
FROM p ORDER BY order_year NULLS LAST, order_quarter NULLS LAST
