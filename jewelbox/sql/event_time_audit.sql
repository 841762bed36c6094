WITH classed AS (
    SELECT CASE WHEN time_stamp IS NULL THEN 'null'
                WHEN CAST(make_timestamp(time_stamp * 1000000) AS DATE) < DATE '2020-01-01' THEN 'before_calendar'
                WHEN CAST(make_timestamp(time_stamp * 1000000) AS DATE) <= DATE '2030-12-30' THEN 'in_calendar'
                ELSE 'after_calendar' END AS time_class,
           collection, make_timestamp(time_stamp * 1000000) AS ts
    FROM tracking_events
)
SELECT k.time_class, count(c.time_class) AS rows,
       count(c.time_class) FILTER (WHERE c.collection = 'checkout_success') AS checkout_rows,
       min(c.ts) AS min_ts, max(c.ts) AS max_ts
FROM (VALUES ('null'), ('before_calendar'), ('in_calendar'), ('after_calendar')) k(time_class)
LEFT JOIN classed c USING (time_class)
GROUP BY k.time_class
