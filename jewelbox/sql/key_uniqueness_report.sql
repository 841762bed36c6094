WITH r AS (
    SELECT 'stage_products' AS table_name, 'product_id' AS column_name,
           (SELECT count(*) FROM (SELECT product_id FROM stage_products WHERE product_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)) AS duplicated_values
    UNION ALL SELECT 'dim_product', 'product_key',
           (SELECT count(*) FROM (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_product', 'product_id',
           (SELECT count(*) FROM (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_customer', 'user_id',
           (SELECT count(*) FROM (SELECT user_id FROM dim_customer WHERE user_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_store', 'store_id',
           (SELECT count(*) FROM (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_location', 'location_key',
           (SELECT count(*) FROM (SELECT location_key FROM dim_location
                                  WHERE location_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_date', 'date_key',
           (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_date', 'date_day',
           (SELECT count(*) FROM (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_currency_rate', 'currency_code',
           (SELECT count(*) FROM (SELECT currency_code FROM dim_currency_rate
                                  WHERE currency_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
SELECT table_name, column_name, duplicated_values,
       CASE WHEN duplicated_values = 0 THEN 'PASS' ELSE 'ERROR' END AS status
FROM r
