-- Region, category and top-ten product breakdown of lines dated 2023-01-01..2024-06-30 in kitchen, garden, toys.
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, unit_price, quantity,
           coalesce(discount_pct, 0) AS discount_pct, gross_amount,
           coalesce(discount_amount, 0) AS discount_amount, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
s AS (SELECT * FROM cur WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
      AND category IN ('kitchen', 'garden', 'toys'))
SELECT 'region' AS breakdown, region AS name, CAST(sum(net_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS amount FROM s GROUP BY region
UNION ALL
SELECT 'category', category, CAST(sum(net_amount) AS DECIMAL(28,2)), CAST(sum(quantity) AS BIGINT) FROM s GROUP BY category
UNION ALL
SELECT * FROM (SELECT 'product', product_name, CAST(sum(net_amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(quantity) AS BIGINT)
               FROM s GROUP BY product_name ORDER BY revenue DESC, product_name LIMIT 10)
