WITH r AS (
    SELECT unnest(['quantity > 0', 'price_original >= 0', 'price_usd >= 0',
                   'line_total_usd >= 0', 'is_paypal IN (true, false)']) AS rule,
           unnest([count(*) FILTER (WHERE NOT (quantity > 0)),
                   count(*) FILTER (WHERE NOT (price_original >= 0)),
                   count(*) FILTER (WHERE NOT (price_usd >= 0)),
                   count(*) FILTER (WHERE NOT (line_total_usd >= 0)),
                   count(*) FILTER (WHERE NOT (is_paypal IN (true, false)))]) AS failing_rows
    FROM fact
)
SELECT rule, failing_rows, CASE WHEN failing_rows = 0 THEN 'PASS' ELSE 'ERROR' END AS status
FROM r
