-- Customers per month of first order, with how many buy in each later month.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
m AS (
    SELECT customer_id, date_trunc('month', order_date) AS month, sum(net_amount) AS revenue,
           min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS cohort
    FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id, date_trunc('month', order_date)
),
c AS (
    SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
           count(DISTINCT customer_id) AS customers, sum(revenue) AS revenue
    FROM m GROUP BY 1, 2
)
SELECT CAST(c.cohort AS DATE) AS cohort_month, c.months_since, CAST(c.customers AS BIGINT) AS customers,
       CAST(c.revenue AS DECIMAL(28,2)) AS revenue, c.customers / CAST(z.customers AS DOUBLE) AS retention
FROM c JOIN c AS z ON z.cohort = c.cohort AND z.months_since = 0
