-- Revenue per order month; months without lines are absent.
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, unit_price, quantity,
           coalesce(discount_pct, 0) AS discount_pct, gross_amount,
           coalesce(discount_amount, 0) AS discount_amount, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(net_amount) AS DECIMAL(28,2)) AS revenue
FROM cur GROUP BY 1 ORDER BY 1
