-- Scaled recency, ln(1 + frequency) and ln(1 + spend) of buyers with positive spend (population deviation).
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
r AS (SELECT customer_id, CAST((SELECT max(order_date) FROM cur) - max(order_date) AS DOUBLE) AS x1,
             ln(1 + count(DISTINCT order_id)) AS x2, ln(1 + CAST(sum(net_amount) AS DOUBLE)) AS x3
      FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(net_amount) > 0),
s AS (SELECT avg(x1) AS a1, stddev_pop(x1) AS d1, avg(x2) AS a2, stddev_pop(x2) AS d2, avg(x3) AS a3, stddev_pop(x3) AS d3 FROM r)
SELECT customer_id,
       CASE WHEN d1 > 0 THEN (x1 - a1) / d1 ELSE 0 END AS z_recency,
       CASE WHEN d2 > 0 THEN (x2 - a2) / d2 ELSE 0 END AS z_frequency,
       CASE WHEN d3 > 0 THEN (x3 - a3) / d3 ELSE 0 END AS z_monetary
FROM r, s
