SELECT * FROM (VALUES
    ('stage_sales_lines', (SELECT count(*) FROM staged)),
    ('stage_products', (SELECT count(*) FROM stage_products)),
    ('stage_ip_locations', (SELECT count(*) FROM stage_ip_locations)),
    ('dim_date', (SELECT count(*) FROM dim_date)),
    ('dim_product', (SELECT count(*) FROM dim_product)),
    ('dim_customer', (SELECT count(*) FROM dim_customer)),
    ('dim_store', (SELECT count(*) FROM dim_store)),
    ('dim_location', (SELECT count(*) FROM dim_location)),
    ('dim_currency_rate', (SELECT count(*) FROM dim_currency_rate)),
    ('fact_sales_lines', (SELECT count(*) FROM fact)),
    ('mart_sales_complete', (SELECT count(*) FROM mart))) t(table_name, row_count)
