-- Per order month: distinct rows, rows more than 2 days late (UTC date), re-sent rows, longest delay.
WITH d AS (SELECT DISTINCT ON (order_id, product_name, received_at) * FROM order_lines),
f AS (SELECT *, min(received_at) OVER (PARTITION BY order_id, product_name) AS first_received,
             CAST(timezone('UTC', received_at) AS DATE) - order_date AS delay FROM d)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows_received,
       CAST(count(*) FILTER (WHERE delay > 2) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE received_at > first_received) AS BIGINT) AS resent_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM f GROUP BY 1
