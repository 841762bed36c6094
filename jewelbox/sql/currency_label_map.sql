SELECT raw_currency AS currency_label, any_value(currency_code) AS currency_code,
       bool_or(currency_matched) AS matched, count(*) AS line_count
FROM cleaned_lines GROUP BY raw_currency
