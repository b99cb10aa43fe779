-- Rows that would break each rule of the four-table schema.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
)
SELECT 'order_items' AS table_name, 'repeated_line' AS rule,
       CAST((SELECT count(*) FROM order_lines) - (SELECT count(*) FROM cur) AS BIGINT) AS violations
UNION ALL SELECT 'order_items', 'amount_mismatch',
       CAST(count(*) AS BIGINT) FROM cur WHERE net_amount <> gross_amount - coalesce(discount_amount, 0)
UNION ALL SELECT 'orders', 'null_customer', CAST(count(DISTINCT order_id) AS BIGINT) FROM cur WHERE customer_id IS NULL
UNION ALL SELECT 'orders', 'conflicting_header', CAST(count(*) AS BIGINT) FROM (
       SELECT order_id FROM cur GROUP BY order_id
       HAVING count(DISTINCT order_date) > 1 OR count(DISTINCT customer_id) > 1)
UNION ALL SELECT 'customers', 'null_region', CAST(count(*) AS BIGINT) FROM (
       SELECT customer_id FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(region) = 0)
UNION ALL SELECT 'products', 'conflicting_category', CAST(count(*) AS BIGINT) FROM (
       SELECT product_name FROM cur GROUP BY product_name HAVING count(DISTINCT lower(trim(category))) > 1)
