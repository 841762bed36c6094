WITH r AS (
    SELECT 'date_key' AS column_name, 'dim_date.date_key' AS parent, 'error' AS severity,
           (SELECT count(*) FROM fact f WHERE f.date_key IS NOT NULL
              AND f.date_key NOT IN (SELECT date_key FROM dim_date)) AS failing_rows
    UNION ALL SELECT 'product_key', 'dim_product.product_key', 'warn',
           (SELECT count(*) FROM fact f WHERE f.product_key IS NOT NULL
              AND f.product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key <> -1))
    UNION ALL SELECT 'user_id', 'dim_customer.user_id', 'error',
           (SELECT count(*) FROM fact f WHERE f.user_id IS NOT NULL
              AND f.user_id NOT IN (SELECT user_id FROM dim_customer))
    UNION ALL SELECT 'store_id', 'dim_store.store_id', 'error',
           (SELECT count(*) FROM fact f WHERE f.store_id IS NOT NULL
              AND f.store_id NOT IN (SELECT store_id FROM dim_store))
    UNION ALL SELECT 'location_key', 'dim_location.location_key', 'error',
           (SELECT count(*) FROM fact f WHERE f.location_key IS NOT NULL
              AND f.location_key NOT IN (SELECT location_key FROM dim_location))
    UNION ALL SELECT 'currency_code', 'dim_currency_rate.currency_code', 'error',
           (SELECT count(*) FROM fact f WHERE f.currency_code IS NOT NULL
              AND f.currency_code NOT IN (SELECT currency_code FROM dim_currency_rate))
)
SELECT column_name, parent, failing_rows, severity,
       CASE WHEN failing_rows = 0 THEN 'PASS' WHEN severity = 'warn' THEN 'WARN' ELSE 'ERROR' END
           AS status
FROM r
