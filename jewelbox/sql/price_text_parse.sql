SELECT raw_price AS price_text, any_value(price_original) AS price_original,
       count(*) AS line_count
FROM cleaned_lines GROUP BY raw_price
