-- Keys of stored orders and order items whose parent row the NOT NULL rules rejected.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
c AS (SELECT customer_id FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
      HAVING arg_min_null(region, (order_date, order_id, product_name)) IS NOT NULL),
p AS (SELECT product_name, row_number() OVER (ORDER BY min(order_date), product_name) AS product_id,
             arg_min_null(category, (order_date, order_id)) AS category
      FROM cur GROUP BY product_name),
o AS (SELECT order_id, arg_min_null(customer_id, (order_date, product_name)) AS customer_id FROM cur GROUP BY order_id)
SELECT 'orders.customer_id' AS relationship, customer_id AS ref, count(*) AS child_rows
FROM o WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c) GROUP BY customer_id
UNION ALL
SELECT 'order_items.order_id', order_id, count(*) FROM cur JOIN o USING (order_id) WHERE o.customer_id IS NULL GROUP BY order_id
UNION ALL
SELECT 'order_items.product_id', CAST(p.product_id AS VARCHAR), count(*) FROM cur JOIN p USING (product_name) WHERE p.category IS NULL GROUP BY p.product_id
