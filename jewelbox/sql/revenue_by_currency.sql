SELECT currency_code, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(price_original * quantity)::DECIMAL(38,9) AS revenue_original,
       sum(line_total_usd) AS revenue_usd,
       bool_or(exchange_rate_to_usd IS NOT NULL) AS has_rate
FROM paid GROUP BY currency_code
