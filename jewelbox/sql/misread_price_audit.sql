WITH texts AS (
    SELECT DISTINCT mongo_id, cart_position, product_id, raw_price, raw_currency FROM judged_lines
),
priced AS (
    SELECT DISTINCT f.mongo_id, f.cart_position::INTEGER AS cart_position, f.order_id, f.store_id, t.product_id,
           t.raw_price AS price_text, t.raw_currency AS currency_label, f.price_usd, f.line_total_usd,
           p.max_price * COALESCE(r.exchange_rate_to_usd, 1)::DOUBLE AS catalog_max_usd
    FROM fact f JOIN texts t USING (mongo_id, cart_position)
    JOIN dim_product p ON p.product_id = t.product_id AND p.product_id <> -1 AND p.max_price > 0
    LEFT JOIN currency_rates r ON r.currency_code = p.price_currency
)
SELECT *, price_usd::DOUBLE / catalog_max_usd AS ratio FROM priced
WHERE price_usd::DOUBLE / catalog_max_usd > 10
