-- DuckDB statement of the warehouse, from raw tables to the mart, as CTEs.
-- {currency_labels} is replaced by a VALUES list of (label, code).
currency_labels(label, code) AS (VALUES {currency_labels}),
checkout_items AS (
    SELECT mongo_id, order_id, device_id, user_id_db, email_address, ip, store_id, time_stamp,
           collection, user_agent, current_url, referrer_url,
           generate_subscripts(cart_products, 1) - 1 AS cart_position,
           unnest(cart_products) AS item
    FROM tracking_events
    WHERE collection = 'checkout_success' AND order_id IS NOT NULL
),
checkout_lines AS (
    SELECT c.*, item.product_id AS raw_product_id, item.price AS raw_price,
           item.amount AS raw_amount, item.currency AS raw_currency,
           CASE WHEN item.price IS NULL OR regexp_matches(item.price, '^\s*$') THEN NULL
                WHEN item.price = 'Free' THEN '0'
                WHEN regexp_matches(item.price, ',[0-9]{1,2}$')
                    THEN replace(regexp_replace(item.price, '[^0-9,]', '', 'g'), ',', '.')
                WHEN regexp_matches(item.price, '\.[0-9]{1,2}$')
                    THEN regexp_replace(item.price, '[^0-9.]', '', 'g')
                ELSE regexp_replace(item.price, '[^0-9]', '', 'g') END AS price_digits
    FROM checkout_items c
),
cleaned_lines AS (
    SELECT l.*,
           TRY_CAST(price_digits AS DOUBLE) AS price_original,
           TRY_CAST(price_digits AS DECIMAL(22,2)) AS price_exact,
           CASE WHEN regexp_matches(raw_product_id, '^[+-]?[0-9]+$')
                THEN TRY_CAST(raw_product_id AS BIGINT) END AS product_id,
           CASE WHEN cl.label IS NULL THEN 'USD' ELSE cl.code END AS currency_code,
           cl.label IS NOT NULL AS currency_matched
    FROM checkout_lines l LEFT JOIN currency_labels cl ON cl.label = l.raw_currency
),
judged_lines AS (
    SELECT *,
           CASE WHEN price_original IS NULL OR price_original < 0 THEN 'bad_price'
                WHEN raw_amount IS NULL OR raw_amount <= 0 THEN 'bad_quantity'
                WHEN product_id IS NULL THEN 'bad_product' END AS reason
    FROM cleaned_lines
),
staged AS (
    SELECT mongo_id, order_id, device_id, COALESCE(user_id_db, device_id) AS user_id,
           email_address AS email, ip AS ip_address, product_id, store_id, price_original,
           raw_amount AS quantity, currency_code, FALSE AS is_paypal,
           make_timestamp(time_stamp * 1000000) AS event_ts,
           CAST(make_timestamp(time_stamp * 1000000) AS DATE) AS order_date,
           user_agent, collection AS event_collection,
           CASE WHEN starts_with(current_url, 'http://') OR starts_with(current_url, 'https://')
                THEN current_url END AS current_url,
           CASE WHEN starts_with(referrer_url, 'http://') OR starts_with(referrer_url, 'https://')
                THEN referrer_url END AS referrer_url,
           cart_position, raw_price, price_exact, user_id_db
    FROM judged_lines
    WHERE reason IS NULL
),
products_numbered AS (
    SELECT *, CASE WHEN regexp_matches(product_id, '^[+-]?[0-9]+$')
                   THEN TRY_CAST(product_id AS BIGINT) END AS pid
    FROM products_raw
),
products_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY pid
        ORDER BY (min_price IS NULL), COALESCE(price, 0) DESC, product_id ASC NULLS LAST,
                 product_name ASC NULLS LAST, sku ASC NULLS LAST, collection ASC NULLS LAST,
                 product_type ASC NULLS LAST, category ASC NULLS LAST, gender ASC NULLS LAST,
                 price ASC NULLS LAST, min_price ASC NULLS LAST, max_price ASC NULLS LAST,
                 min_price_format ASC NULLS LAST) AS rn
    FROM products_numbered WHERE pid IS NOT NULL
),
stage_products AS (
    SELECT pid AS product_id, COALESCE(product_name, 'Unknown Product') AS product_name,
           COALESCE(sku, 'UNKNOWN') AS sku, collection, product_type, category, gender,
           COALESCE(min_price, 0.0) AS min_price_original,
           COALESCE(max_price, 0.0) AS max_price_original,
           CASE WHEN contains(min_price_format, '€') THEN 'EUR'
                WHEN contains(min_price_format, '$') THEN 'USD' ELSE 'EUR' END AS price_currency
    FROM products_ranked WHERE rn = 1
    UNION ALL
    SELECT -1, 'Unknown / Discontinued Product', 'UNKNOWN', NULL, NULL, NULL, NULL, 0.0, 0.0, 'USD'
),
ips_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ip
        ORDER BY country_long ASC NULLS LAST, region ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM ip_locations WHERE ip IS NOT NULL
),
stage_ip_locations AS (
    SELECT ip AS ip_address, country_long AS country_name, region AS region_name,
           city AS city_name,
           ('0x' || substr(md5(
               COALESCE(length(country_long)::VARCHAR || ':' || country_long, 'N')
               || COALESCE(length(region)::VARCHAR || ':' || region, 'N')
               || COALESCE(length(city)::VARCHAR || ':' || city, 'N')), 1, 15))::BIGINT
               AS location_key
    FROM ips_ranked WHERE rn = 1
),
dim_date AS (
    SELECT strftime(d, '%Y%m%d') AS date_key, d AS date_day, year(d)::BIGINT AS year,
           quarter(d)::BIGINT AS quarter, month(d)::BIGINT AS month, day(d)::BIGINT AS day,
           monthname(d) AS month_name, dayname(d) AS day_name,
           (dayofweek(d) + 1)::BIGINT AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
    FROM (SELECT CAST(r AS DATE) AS d
          FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(r))
),
dim_product AS (
    SELECT CASE WHEN product_id = -1 THEN -1 ELSE ('0x' || substr(md5(
               length(product_id::VARCHAR)::VARCHAR || ':' || product_id::VARCHAR), 1, 15))::BIGINT
           END AS product_key,
           product_id, product_name, sku, collection, product_type, category, gender,
           min_price_original AS min_price, max_price_original AS max_price, price_currency
    FROM stage_products
),
customer_newest AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY event_ts DESC NULLS LAST, mongo_id DESC) AS rn
    FROM staged WHERE user_id IS NOT NULL
),
customer_totals AS (
    SELECT user_id, min(order_date) AS first_order_date, min(order_date) AS first_order_date2,
           max(order_date) AS last_order_date, count(DISTINCT order_id) AS total_orders,
           count(*) AS total_lines
    FROM staged WHERE user_id IS NOT NULL GROUP BY user_id
),
dim_customer AS (
    SELECT n.user_id, n.email, n.device_id, n.user_agent, t.first_order_date,
           t.total_orders
    FROM customer_newest n JOIN customer_totals t USING (user_id) WHERE n.rn = 1
),
store_hosts AS (
    SELECT store_id, regexp_extract(current_url, '://([^/?#:]*)', 1) AS host, count(*) AS n
    FROM staged WHERE store_id IS NOT NULL AND current_url IS NOT NULL
    GROUP BY ALL
),
store_main_host AS (
    SELECT store_id, host AS store_domain FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY n DESC, host ASC) AS rn
        FROM store_hosts) WHERE rn = 1
),
store_country_match AS (
    SELECT store_id, country FROM (
        SELECT h.store_id, d.country, row_number() OVER (
            PARTITION BY h.store_id ORDER BY length(d.domain_suffix) DESC) AS rn
        FROM store_main_host h JOIN domain_countries d
          ON h.store_domain = d.domain_suffix OR ends_with(h.store_domain, '.' || d.domain_suffix))
    WHERE rn = 1
),
store_attributes AS (
    SELECT h.store_id, h.store_domain, m.country AS store_country
    FROM store_main_host h LEFT JOIN store_country_match m USING (store_id)
),
dim_store AS (
    SELECT s.store_id, 'Store ' || s.store_id AS store_name, a.store_domain, a.store_country
    FROM (SELECT DISTINCT store_id FROM staged WHERE store_id IS NOT NULL) s
    LEFT JOIN store_attributes a USING (store_id)
),
dim_location AS (
    SELECT DISTINCT location_key, country_name, region_name, city_name FROM stage_ip_locations
),
dim_currency_rate AS (
    SELECT currency_code::VARCHAR AS currency_code, currency_name::VARCHAR AS currency_name,
           exchange_rate_to_usd::DECIMAL(38,9) AS exchange_rate_to_usd, effective_date
    FROM currency_rates
),
fact_lines AS (
    SELECT s.*, COALESCE(p.product_key, -1) AS product_key, i.location_key,
           COALESCE(r.exchange_rate_to_usd, 1)::DECIMAL(15,9) AS rate
    FROM staged s
    LEFT JOIN dim_product p ON p.product_id = s.product_id
    LEFT JOIN stage_ip_locations i ON i.ip_address = s.ip_address
    LEFT JOIN currency_rates r ON r.currency_code = s.currency_code
),
fact AS (
    SELECT ('0x' || substr(md5(
               length(mongo_id)::VARCHAR || ':' || mongo_id
               || length(product_id::VARCHAR)::VARCHAR || ':' || product_id::VARCHAR), 1, 15))::BIGINT
               AS sales_order_item_key,
           CASE WHEN year(order_date) > 9999 THEN '+' ELSE '' END || strftime(order_date, '%Y%m%d')
               AS date_key,
           product_key, user_id, store_id, location_key, order_id, ip_address, order_date,
           quantity::DECIMAL(38,9) AS quantity, price_exact::DECIMAL(38,9) AS price_original,
           currency_code,
           round(price_exact * rate, 9)::DECIMAL(38,9) AS price_usd,
           round(TRY_CAST(price_exact * quantity AS DECIMAL(22,2)) * rate, 9)::DECIMAL(38,9)
               AS line_total_usd,
           is_paypal, event_ts, mongo_id, cart_position
    FROM fact_lines
),
mart AS (
    SELECT f.sales_order_item_key, f.order_id, f.ip_address, f.event_ts, f.order_date,
           d.date_key, d.year AS order_year, d.quarter AS order_quarter, d.month AS order_month,
           d.month_name AS order_month_name, d.day AS order_day, d.day_of_week, d.day_name,
           d.is_weekend, f.product_key, p.product_id, p.product_name, p.sku, p.collection,
           p.product_type, p.category, p.gender, p.min_price AS product_min_price,
           p.max_price AS product_max_price, p.price_currency AS product_currency, f.user_id,
           c.email, c.device_id, c.user_agent, c.first_order_date AS customer_first_order_date,
           c.total_orders AS customer_lifetime_orders,
           COALESCE(f.order_date = c.first_order_date, FALSE) AS is_first_order,
           date_diff('day', c.first_order_date, f.order_date)::BIGINT AS days_since_first_order,
           f.store_id, s.store_name, s.store_domain, s.store_country, f.location_key,
           l.country_name AS customer_country, l.region_name AS customer_region,
           l.city_name AS customer_city, f.currency_code, r.exchange_rate_to_usd, f.quantity,
           f.price_original, f.price_usd, f.line_total_usd,
           ((f.line_total_usd * 1000000000)::HUGEINT // f.quantity::HUGEINT
            + CASE WHEN 2 * ((f.line_total_usd * 1000000000)::HUGEINT % f.quantity::HUGEINT)
                        >= f.quantity::HUGEINT THEN 1 ELSE 0 END)::DECIMAL(38,0)
               * 0.000000001::DECIMAL(10,9) AS unit_price_usd,
           f.is_paypal, f.product_key = -1 AS is_unknown_product,
           f.price_original = 0 AS is_free_item
    FROM fact f
    LEFT JOIN dim_date d ON d.date_key = f.date_key
    LEFT JOIN dim_product p ON p.product_key = f.product_key
    LEFT JOIN dim_customer c ON c.user_id = f.user_id
    LEFT JOIN dim_store s ON s.store_id = f.store_id
    LEFT JOIN dim_location l ON l.location_key = f.location_key
    LEFT JOIN dim_currency_rate r ON r.currency_code = f.currency_code
),
paid AS (SELECT * FROM mart WHERE price_usd > 0),
paid_known AS (SELECT * FROM mart WHERE price_usd > 0 AND NOT is_unknown_product)
