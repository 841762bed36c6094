SELECT 'Paid Items' AS item_type, count(*) FILTER (WHERE NOT is_free_item) AS line_items,
       sum(line_total_usd) FILTER (WHERE NOT is_free_item) AS revenue
FROM mart
UNION ALL
SELECT 'Free Items', count(*) FILTER (WHERE is_free_item), 0::DECIMAL(38,9)
FROM mart
