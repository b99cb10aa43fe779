-- Customers from current lines: region of the earliest line, id as name, no email, earliest order date.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
)
SELECT customer_id, customer_id AS customer_name, CAST(NULL AS VARCHAR) AS email,
       lower(trim(arg_min_null(region, (order_date, order_id, product_name)))) AS region, min(order_date) AS acquired_date
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
