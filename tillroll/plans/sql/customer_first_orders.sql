-- Signup date against first order date and distinct orders for every master customer.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
f AS (SELECT customer_id, min(order_date) AS first_order_date, count(DISTINCT order_id) AS orders
      FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT m.customer_id, m.acquired_date, f.first_order_date,
       CAST(f.first_order_date - m.acquired_date AS INTEGER) AS days_to_first_order,
       CAST(coalesce(f.orders, 0) AS BIGINT) AS orders
FROM customer_master m LEFT JOIN f USING (customer_id)
