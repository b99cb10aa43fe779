-- Size, date span, distinct keys and late rows of the raw extract.
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, product_name FROM order_lines)) AS BIGINT) AS current_lines,
       min(order_date) AS first_date, max(order_date) AS last_date,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) - order_date > 2) AS BIGINT) AS late_rows
FROM order_lines
