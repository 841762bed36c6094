SELECT raw_price AS price_text, count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM cleaned_lines
WHERE NOT regexp_matches(raw_price, '^\s*$') AND (price_original IS NULL OR raw_price = 'Free')
GROUP BY raw_price
