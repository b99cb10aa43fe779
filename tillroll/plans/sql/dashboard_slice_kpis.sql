-- Headline KPIs over lines dated 2023-01-01..2024-06-30 in regions central and pacific.
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, unit_price, quantity,
           coalesce(discount_pct, 0) AS discount_pct, gross_amount,
           coalesce(discount_amount, 0) AS discount_amount, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
s AS (SELECT * FROM cur WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' AND region IN ('central', 'pacific')),
per_order AS (SELECT order_id, sum(net_amount) AS rev FROM s GROUP BY order_id),
t AS (SELECT sum(rev) AS total_revenue, count(*) AS total_orders FROM per_order),
c AS (SELECT count(DISTINCT customer_id) AS unique_customers FROM s)
SELECT CAST(total_revenue AS DECIMAL(28,2)) AS total_revenue, CAST(total_orders AS BIGINT) AS total_orders,
       CASE WHEN total_orders > 0 THEN CAST(CAST(
           sign(CAST(total_revenue * 100 AS HUGEINT))
           * ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + total_orders) // (2 * total_orders))
           AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS avg_order_value,
       CAST(unique_customers AS BIGINT) AS unique_customers
FROM t, c
