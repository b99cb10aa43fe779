-- Customers per first-order month and the revenue of their first month.
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, unit_price, quantity,
           coalesce(discount_pct, 0) AS discount_pct, gross_amount,
           coalesce(discount_amount, 0) AS discount_amount, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
f AS (SELECT customer_id, date_trunc('month', min(order_date)) AS first_month FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(f.first_month AS DATE) AS month, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS new_customers,
       CAST(sum(c.net_amount) AS DECIMAL(28,2)) AS first_month_revenue
FROM f JOIN cur c ON c.customer_id = f.customer_id AND date_trunc('month', c.order_date) = f.first_month
GROUP BY f.first_month ORDER BY month
