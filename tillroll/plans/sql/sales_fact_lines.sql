-- Current lines joined to their order header, customer region and product category.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
o AS (SELECT order_id, arg_min_null(customer_id, (order_date, product_name)) AS customer_id, min(order_date) AS order_date
      FROM cur GROUP BY order_id),
c AS (SELECT customer_id, lower(trim(arg_min_null(region, (order_date, order_id, product_name)))) AS region
      FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id),
p AS (SELECT product_name, arg_min_null(lower(trim(category)), (order_date, order_id)) AS category FROM cur GROUP BY product_name)
SELECT l.order_id, o.order_date, o.customer_id, c.region, l.product_name, p.category, l.quantity,
       coalesce(l.discount_pct, 0) AS discount_pct, l.gross_amount, coalesce(l.discount_amount, 0) AS discount_amount,
       l.net_amount
FROM cur l JOIN o USING (order_id) LEFT JOIN c ON c.customer_id = o.customer_id JOIN p USING (product_name)
