SELECT (SELECT count(*) FROM fact) AS total_lines,
       (SELECT count(DISTINCT order_id) FROM fact) AS total_orders,
       (SELECT count(*) FROM dim_product WHERE product_id <> -1) AS products,
       (SELECT count(*) FROM dim_customer) AS customers,
       (SELECT count(*) FROM dim_store) AS stores,
       (SELECT count(DISTINCT customer_country) FROM mart) AS countries,
       (SELECT count(DISTINCT currency_code) FROM fact) AS currencies,
       (SELECT min(date_day) FROM dim_date) AS calendar_start,
       (SELECT max(date_day) FROM dim_date) AS calendar_end
