SELECT user_id, first_order_date, last_order_date, total_orders, total_lines
FROM customer_totals
