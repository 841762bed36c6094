WITH arrived AS (
    SELECT mongo_id, date_trunc('month', make_timestamp(min(received_at) * 1000000))::DATE AS load_month
    FROM event_arrivals
    WHERE received_at >= epoch(TIMESTAMP '2020-01-01') AND received_at < epoch(TIMESTAMP '2030-12-31')
      AND mongo_id IN (SELECT mongo_id FROM tracking_events)
    GROUP BY mongo_id
),
loads AS (
    SELECT load_month, row_number() OVER (ORDER BY load_month) AS version, count(*) OVER () AS newest
    FROM (SELECT DISTINCT load_month FROM arrived UNION SELECT NULL WHERE NOT EXISTS (SELECT * FROM arrived))
),
loaded AS (
    SELECT f.*, COALESCE(l.version, (SELECT max(version) FROM loads)) AS since
    FROM fact f LEFT JOIN arrived a USING (mongo_id) LEFT JOIN loads l ON l.load_month = a.load_month
)
SELECT v.version, v.load_month, count(f.since) AS lines, count(DISTINCT f.order_id) AS orders,
       COALESCE(sum(f.line_total_usd), 0)::DECIMAL(38,9) AS revenue, v.version = v.newest AS is_current
FROM loads v LEFT JOIN loaded f ON f.since <= v.version
WHERE v.version > v.newest - 2 GROUP BY ALL
