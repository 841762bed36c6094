SELECT raw_price AS price_text, count(*) AS line_count,
       count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM staged WHERE price_original = 0 GROUP BY raw_price
