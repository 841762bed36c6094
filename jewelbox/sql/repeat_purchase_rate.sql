WITH o AS (
    SELECT user_id, order_id, min(order_date) AS order_date
    FROM staged WHERE user_id IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL
),
n AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_date NULLS LAST, order_id) AS k
    FROM o
),
u AS (
    SELECT user_id, min(order_date) FILTER (WHERE k = 1) AS first_date,
           min(order_date) FILTER (WHERE k = 2) AS second_date
    FROM n GROUP BY user_id
)
SELECT date_trunc('month', first_date)::DATE AS cohort_month, count(*) AS customers,
       count(*) FILTER (WHERE second_date - first_date <= 30) AS repeat_30d,
       count(*) FILTER (WHERE second_date - first_date <= 90) AS repeat_90d,
       count(*) FILTER (WHERE second_date - first_date <= 365) AS repeat_365d,
       (count(*) FILTER (WHERE second_date - first_date <= 30))::DOUBLE / count(*) AS repeat_30d_rate,
       (count(*) FILTER (WHERE second_date - first_date <= 90))::DOUBLE / count(*) AS repeat_90d_rate,
       (count(*) FILTER (WHERE second_date - first_date <= 365))::DOUBLE / count(*) AS repeat_365d_rate
FROM u WHERE first_date IS NOT NULL GROUP BY 1
