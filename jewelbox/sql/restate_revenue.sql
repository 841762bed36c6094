WITH priced AS (
    SELECT f.mongo_id, f.cart_position, f.store_id, f.order_id, f.quantity::DECIMAL(18,0) AS quantity, e.time_stamp,
           CASE WHEN f.order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-30'
                THEN date_trunc('month', f.order_date)::DATE END AS order_month,
           f.line_total_usd, COALESCE(r.exchange_rate_to_usd, 1)::DECIMAL(15,9) AS old_rate, f.price_original,
           regexp_extract(l.raw_price, '(?s)[0-9](.*[0-9])?') AS shown,
           regexp_replace(l.raw_currency, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS label
    FROM fact f
    JOIN (SELECT DISTINCT mongo_id, time_stamp FROM tracking_events) e USING (mongo_id)
    JOIN (SELECT DISTINCT mongo_id, cart_position, raw_price, raw_currency FROM cleaned_lines) l
      USING (mongo_id, cart_position)
    LEFT JOIN currency_rates r ON r.currency_code = f.currency_code
),
reread AS (
    SELECT p.*,
           COALESCE(CASE WHEN shown = '' THEN price_original::DECIMAL(22,2) ELSE TRY_CAST(
               CASE WHEN regexp_matches(shown, ',[0-9]{1,2}$') THEN replace(regexp_replace(shown, '[^0-9,]', '', 'g'), ',', '.')
                    WHEN regexp_matches(shown, '\.[0-9]{1,2}$') THEN regexp_replace(shown, '[^0-9.]', '', 'g')
                    ELSE regexp_replace(shown, '[^0-9]', '', 'g') END AS DECIMAL(22,2)) END, 0) AS price,
           COALESCE(r.exchange_rate_to_usd, 1)::DECIMAL(15,9) AS new_rate,
           row_number() OVER (PARTITION BY mongo_id, cart_position) AS copy,
           first_value(mongo_id) OVER (PARTITION BY order_id ORDER BY time_stamp NULLS LAST, mongo_id) = mongo_id AS counts
    FROM priced p LEFT JOIN currency_labels c ON c.label = p.label
    LEFT JOIN currency_rates s ON upper(s.currency_code) = upper(p.label)
    LEFT JOIN currency_rates r
      ON r.currency_code = CASE WHEN c.label IS NOT NULL THEN c.code ELSE COALESCE(s.currency_code, 'USD') END
),
amounts AS (
    SELECT *, round(TRY_CAST(price * quantity AS DECIMAL(22,2)) * old_rate, 9)::DECIMAL(38,9) AS reread_usd,
           round(TRY_CAST(price * quantity AS DECIMAL(22,2)) * new_rate, 9)::DECIMAL(38,9) AS restated_usd
    FROM reread
)
SELECT store_id, order_month, sum(line_total_usd)::DECIMAL(38,9) AS reported,
       -COALESCE(sum(line_total_usd) FILTER (WHERE copy > 1), 0)::DECIMAL(38,9) AS repeats,
       -COALESCE(sum(line_total_usd) FILTER (WHERE copy = 1 AND NOT counts), 0)::DECIMAL(38,9) AS resends,
       COALESCE(sum(reread_usd - line_total_usd) FILTER (WHERE copy = 1 AND counts), 0)::DECIMAL(38,9) AS prices,
       COALESCE(sum(restated_usd - reread_usd) FILTER (WHERE copy = 1 AND counts), 0)::DECIMAL(38,9) AS currencies,
       COALESCE(sum(restated_usd) FILTER (WHERE copy = 1 AND counts), 0)::DECIMAL(38,9) AS restated
FROM amounts GROUP BY store_id, order_month
