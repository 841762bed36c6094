WITH per_day AS (
    SELECT store_id, order_date, count(DISTINCT order_id) AS orders FROM staged
    WHERE store_id IS NOT NULL AND order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-30'
    GROUP BY ALL
),
all_days AS (
    SELECT store_id, CAST(unnest(generate_series(min(order_date), (SELECT max(order_date) FROM per_day), INTERVAL 1 DAY))
                          AS DATE) AS order_date
    FROM per_day GROUP BY store_id
),
filled AS (SELECT store_id, order_date, COALESCE(orders, 0) AS orders
           FROM all_days LEFT JOIN per_day USING (store_id, order_date)),
judged AS (
    SELECT d.store_id, d.order_date, d.orders,
           CASE WHEN count(p.orders) = 8 THEN median(p.orders)::DOUBLE END AS expected
    FROM filled d LEFT JOIN filled p
      ON p.store_id = d.store_id AND d.order_date - p.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
)
SELECT store_id, order_date, orders, expected,
       CASE WHEN expected - orders > 3 * sqrt(greatest(expected, 1)) THEN 'low'
            WHEN orders - expected > 3 * sqrt(greatest(expected, 1)) THEN 'high' END AS alert
FROM judged
