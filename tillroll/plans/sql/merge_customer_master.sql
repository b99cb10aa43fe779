-- Customer dimension merged from the customer master and the customers seen on order lines.
WITH seen AS (
    SELECT customer_id, min(order_date) AS first_order,
           lower(trim(arg_min_null(region, (order_date, order_id, product_name, received_at)))) AS line_region
    FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT coalesce(m.customer_id, s.customer_id) AS customer_id,
       CASE WHEN m.customer_id IS NOT NULL THEN m.customer_name ELSE s.customer_id END AS customer_name,
       CASE WHEN m.customer_id IS NOT NULL THEN lower(trim(m.email)) END AS email,
       CASE WHEN m.customer_id IS NOT NULL THEN lower(m.region) ELSE s.line_region END AS region,
       CASE WHEN m.customer_id IS NOT NULL THEN m.acquired_date ELSE s.first_order END AS acquired_date,
       m.customer_id IS NOT NULL AS in_master,
       s.customer_id IS NOT NULL AS has_orders
FROM customer_master m FULL OUTER JOIN seen s ON m.customer_id = s.customer_id
