-- Orders from current lines: customer of the earliest (order_date, product_name) line, earliest date.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
)
SELECT order_id, arg_min_null(customer_id, (order_date, product_name)) AS customer_id, min(order_date) AS order_date
FROM cur GROUP BY order_id
