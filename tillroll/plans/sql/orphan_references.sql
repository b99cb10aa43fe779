-- Customer ids and product names on current lines missing from the master data.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
)
SELECT 'customer' AS relationship, customer_id AS ref, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM cur WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_master)
GROUP BY customer_id
UNION ALL
SELECT 'product', product_name, CAST(count(*) AS BIGINT), CAST(count(DISTINCT order_id) AS BIGINT)
FROM cur WHERE product_name NOT IN (SELECT product_name FROM product_catalog)
GROUP BY product_name
