-- Growth in percent against the previous month with sales, exact half-away rounding.
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, unit_price, quantity,
           coalesce(discount_pct, 0) AS discount_pct, gross_amount,
           coalesce(discount_amount, 0) AS discount_amount, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
m AS (SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(net_amount) * 100 AS HUGEINT) AS cents FROM cur GROUP BY 1),
p AS (SELECT month, cents, lag(cents) OVER (ORDER BY month) AS prev FROM m)
SELECT month, CAST(CAST(cents AS DECIMAL(38,2)) * 0.01 AS DECIMAL(28,2)) AS revenue,
       CASE WHEN prev <> 0 THEN CAST(CAST(sign(cents - prev) * sign(prev)
            * ((2 * abs(cents - prev) * 10000 + abs(prev)) // (2 * abs(prev))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2))
       END AS mom_growth_pct
FROM p ORDER BY month
