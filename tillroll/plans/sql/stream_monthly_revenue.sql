-- Revenue and number of current lines per order month.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(net_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM cur GROUP BY 1
