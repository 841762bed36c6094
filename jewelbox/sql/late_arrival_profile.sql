WITH sold AS (
    SELECT DISTINCT mongo_id, cart_position,
           CASE WHEN order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-30' THEN order_date END AS order_date
    FROM staged
),
received AS (
    SELECT mongo_id, CAST(make_timestamp(min(received_at) * 1000000) AS DATE) AS arrived
    FROM event_arrivals GROUP BY mongo_id
),
delays AS (
    SELECT order_date, CASE WHEN arrived < order_date THEN 0 ELSE arrived - order_date END AS late
    FROM sold LEFT JOIN received USING (mongo_id)
)
SELECT order_date, count(*) AS lines, count(*) - count(late) AS unknown_lines,
       count(*) FILTER (WHERE late > 0) AS late_lines, max(late)::BIGINT AS max_days_late,
       quantile_disc(late, 0.99)::BIGINT AS window_days
FROM delays GROUP BY order_date
