SELECT pid AS product_id, count(*) AS rows, count(DISTINCT price) AS distinct_prices,
       count(min_price) AS with_min_price,
       count(*) - count(DISTINCT (product_id, product_name, sku, collection, product_type,
                                  category, gender, price, min_price, max_price,
                                  min_price_format)) AS exact_repeats
FROM products_numbered WHERE pid IS NOT NULL
GROUP BY pid HAVING count(*) >= 2
