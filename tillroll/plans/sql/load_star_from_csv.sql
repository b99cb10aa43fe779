-- Current lines with what the four tables of the star hold about their order, customer and product.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
c AS (SELECT customer_id, lower(trim(arg_min_null(region, (order_date, order_id, product_name)))) AS region, min(order_date) AS acquired_date
      FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id),
p AS (SELECT product_name, row_number() OVER (ORDER BY min(order_date), product_name) AS product_id,
             lower(trim(arg_min_null(category, (order_date, order_id)))) AS category, arg_min_null(unit_price, (order_date, order_id)) AS unit_price
      FROM cur GROUP BY product_name),
o AS (SELECT order_id, arg_min_null(customer_id, (order_date, product_name)) AS customer_id, min(order_date) AS order_date FROM cur GROUP BY order_id)
SELECT cur.order_id, CAST(row_number() OVER (PARTITION BY cur.order_id ORDER BY cur.product_name) AS BIGINT) AS order_item_id,
       o.order_date, o.customer_id, c.region, c.acquired_date, CAST(p.product_id AS BIGINT) AS product_id, cur.product_name, p.category, p.unit_price,
       cur.quantity, coalesce(cur.discount_pct, 0) AS discount_pct, cur.gross_amount, coalesce(cur.discount_amount, 0) AS discount_amount, cur.net_amount
FROM cur JOIN o USING (order_id) LEFT JOIN c ON c.customer_id = o.customer_id JOIN p ON p.product_name = cur.product_name
