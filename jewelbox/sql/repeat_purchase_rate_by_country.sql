WITH o AS (
    SELECT user_id, order_id, min(order_date) AS order_date, min(store_id) AS store_id
    FROM staged WHERE user_id IS NOT NULL GROUP BY ALL HAVING min(order_date) IS NOT NULL
),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS k FROM o),
u AS (
    SELECT a.store_id, a.order_date AS first_date, b.order_date - a.order_date AS gap
    FROM n a LEFT JOIN n b ON b.user_id = a.user_id AND b.k = 2 WHERE a.k = 1
)
SELECT store_country, date_trunc('month', first_date)::DATE AS first_order_month, count(*) AS customers,
       count(*) FILTER (WHERE gap <= 30) AS repeat_30d, count(*) FILTER (WHERE gap <= 90) AS repeat_90d,
       count(*) FILTER (WHERE gap <= 365) AS repeat_365d,
       (count(*) FILTER (WHERE gap <= 30))::DOUBLE / count(*) AS rate_30d,
       (count(*) FILTER (WHERE gap <= 90))::DOUBLE / count(*) AS rate_90d,
       (count(*) FILTER (WHERE gap <= 365))::DOUBLE / count(*) AS rate_365d
FROM u LEFT JOIN dim_store USING (store_id) GROUP BY 1, 2
