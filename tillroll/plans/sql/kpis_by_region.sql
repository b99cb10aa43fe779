-- Headline KPIs per normalised region.
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, unit_price, quantity,
           coalesce(discount_pct, 0) AS discount_pct, gross_amount,
           coalesce(discount_amount, 0) AS discount_amount, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
per_order AS (SELECT region, order_id, sum(net_amount) AS rev FROM cur GROUP BY region, order_id),
t AS (SELECT region, sum(rev) AS total_revenue, count(*) AS total_orders FROM per_order GROUP BY region),
c AS (SELECT region, count(DISTINCT customer_id) AS unique_customers FROM cur GROUP BY region)
SELECT t.region,
       CAST(total_revenue AS DECIMAL(28,2)) AS total_revenue,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(CAST(
           sign(CAST(total_revenue * 100 AS HUGEINT))
           * ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + total_orders) // (2 * total_orders))
           AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) AS avg_order_value,
       CAST(unique_customers AS BIGINT) AS unique_customers
FROM t JOIN c ON t.region IS NOT DISTINCT FROM c.region
