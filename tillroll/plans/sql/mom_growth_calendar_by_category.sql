-- Calendar month-over-month change per category, as a fraction.
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, unit_price, quantity,
           coalesce(discount_pct, 0) AS discount_pct, gross_amount,
           coalesce(discount_amount, 0) AS discount_amount, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
m AS (SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net_amount) AS revenue FROM cur GROUP BY 1, 2),
g AS (SELECT category, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m GROUP BY category),
d AS (SELECT g.category, g.month, CAST(coalesce(m.revenue, 0) AS DECIMAL(28,2)) AS revenue
      FROM g LEFT JOIN m ON g.category IS NOT DISTINCT FROM m.category AND g.month = m.month),
p AS (SELECT category, month, revenue, lag(revenue) OVER (PARTITION BY category ORDER BY month) AS prior FROM d)
SELECT category, month, revenue,
       CASE WHEN prior <> 0 THEN CAST(revenue - prior AS DOUBLE) / CAST(prior AS DOUBLE) END AS mom_growth
FROM p
