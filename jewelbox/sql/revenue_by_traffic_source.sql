WITH seen AS (
    SELECT DISTINCT mongo_id, device_id, time_stamp,
           regexp_extract(current_url, '^https?://([^/?#:]*)', 1) AS own_host,
           regexp_extract(referrer_url, '^https?://([^/?#:]*)', 1) AS host
    FROM tracking_events
),
referrals AS (
    SELECT * FROM seen WHERE host <> '' AND host NOT IN (SELECT own_host FROM seen WHERE own_host IS NOT NULL)
),
buys AS (SELECT DISTINCT f.mongo_id, s.device_id, s.time_stamp FROM fact f JOIN seen s USING (mongo_id)),
credits AS (
    SELECT b.mongo_id, arg_max(r.host, (r.time_stamp, r.mongo_id)) AS source
    FROM buys b JOIN referrals r ON r.device_id = b.device_id
     AND r.time_stamp BETWEEN b.time_stamp - 2592000 AND b.time_stamp
    GROUP BY b.mongo_id
)
SELECT source, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers,
       sum(line_total_usd) AS revenue
FROM fact LEFT JOIN credits USING (mongo_id) WHERE price_usd > 0 GROUP BY source
