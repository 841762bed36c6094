SELECT price_currency, count(*) AS rows FROM stage_products
WHERE price_currency IS NOT NULL
  AND price_currency NOT IN ('EUR', 'USD', 'BGN', 'GBP', 'TRY', 'PLN')
GROUP BY price_currency
