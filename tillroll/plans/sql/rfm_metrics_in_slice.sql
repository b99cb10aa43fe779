-- RFM per customer over lines dated 2024-07-01 to 2025-06-30.
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, unit_price, quantity,
           coalesce(discount_pct, 0) AS discount_pct, gross_amount,
           coalesce(discount_amount, 0) AS discount_amount, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
s AS (SELECT * FROM cur WHERE order_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30')
SELECT customer_id, CAST((SELECT max(order_date) FROM s) - max(order_date) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS frequency, CAST(sum(net_amount) AS DECIMAL(28,2)) AS monetary
FROM s WHERE customer_id IS NOT NULL GROUP BY customer_id
