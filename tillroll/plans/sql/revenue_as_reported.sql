-- Revenue per order month from the rows received by the end of each report month.
WITH rows AS (SELECT *, date_trunc('month', timezone('UTC', received_at)) AS arrived FROM order_lines),
months AS (SELECT unnest(generate_series(min(arrived), max(arrived), INTERVAL 1 MONTH)) AS report_month FROM rows),
known AS (
    SELECT report_month, order_date, net_amount FROM months JOIN rows ON arrived <= report_month
    QUALIFY row_number() OVER (PARTITION BY report_month, order_id, product_name ORDER BY received_at DESC) = 1
),
t AS (
    SELECT CAST(report_month AS DATE) AS report_month, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(count(*) AS BIGINT) AS lines, CAST(sum(net_amount) AS DECIMAL(28,2)) AS revenue
    FROM known GROUP BY 1, 2
)
SELECT t.*, CAST(t.revenue - coalesce(p.revenue, 0) AS DECIMAL(28,2)) AS change
FROM t LEFT JOIN t AS p ON p.order_month = t.order_month AND p.report_month = t.report_month - INTERVAL 1 MONTH
