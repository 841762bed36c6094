WITH c AS (
    SELECT unnest(['sales_order_item_key', 'date_key', 'product_key', 'user_id', 'store_id',
                   'currency_code', 'order_id', 'order_date', 'quantity', 'price_original',
                   'price_usd', 'line_total_usd', 'is_paypal']) AS column_name,
           unnest([count(*) - count(sales_order_item_key), count(*) - count(date_key),
                   count(*) - count(product_key), count(*) - count(user_id),
                   count(*) - count(store_id), count(*) - count(currency_code),
                   count(*) - count(order_id), count(*) - count(order_date),
                   count(*) - count(quantity), count(*) - count(price_original),
                   count(*) - count(price_usd), count(*) - count(line_total_usd),
                   count(*) - count(is_paypal)]) AS failing_rows
    FROM fact
)
SELECT column_name, failing_rows, CASE WHEN failing_rows = 0 THEN 'PASS' ELSE 'ERROR' END AS status
FROM c
