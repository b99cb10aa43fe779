-- Per-customer last order date, recency, distinct orders and spend over current lines.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
)
SELECT customer_id, max(order_date) AS last_order_date,
       CAST((SELECT max(order_date) FROM cur) - max(order_date) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS frequency, CAST(sum(net_amount) AS DECIMAL(28,2)) AS monetary
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
