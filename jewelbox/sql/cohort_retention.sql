WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', order_date)::DATE AS month
    FROM staged WHERE user_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
       ((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month))::BIGINT
           AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size,
       count(*)::DOUBLE / any_value(s.cohort_size) AS retention
FROM active a JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2
