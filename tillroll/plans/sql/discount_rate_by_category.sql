-- Weighted discount rate per normalised category.
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, unit_price, quantity,
           coalesce(discount_pct, 0) AS discount_pct, gross_amount,
           coalesce(discount_amount, 0) AS discount_amount, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
)
SELECT category, CAST(sum(discount_amount) AS DECIMAL(28,2)) AS total_discount_given,
       CAST(sum(gross_amount) AS DECIMAL(28,2)) AS gross_revenue,
       CAST(sum(discount_amount) AS DOUBLE) / NULLIF(CAST(sum(gross_amount) AS DOUBLE), 0) AS discount_rate
FROM cur GROUP BY category
