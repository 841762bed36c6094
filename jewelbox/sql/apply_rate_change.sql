SELECT CASE WHEN order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-30' THEN order_date END AS order_date,
       count(*) AS lines, sum(line_total_usd)::DECIMAL(38,9) AS revenue_before,
       sum(round((price_original * quantity::DECIMAL(18,0))::DECIMAL(22,2) * 0.25::DECIMAL(15,9), 9))::DECIMAL(38,9)
           AS revenue_after
FROM (SELECT * REPLACE (price_original::DECIMAL(18,2) AS price_original) FROM fact WHERE currency_code = 'PLN')
GROUP BY 1
