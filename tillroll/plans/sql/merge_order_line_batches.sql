-- Stored order-line table after applying every export file: the latest received row per line key.
SELECT order_id, order_date, customer_id, region, product_name, category, unit_price, quantity, discount_pct,
       gross_amount, discount_amount, net_amount, source_file, received_at
FROM order_lines
QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
