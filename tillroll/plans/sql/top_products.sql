-- Ten best (product, category) groups by revenue, ties by product name then category.
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, unit_price, quantity,
           coalesce(discount_pct, 0) AS discount_pct, gross_amount,
           coalesce(discount_amount, 0) AS discount_amount, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
p AS (SELECT product_name, category, sum(net_amount) AS revenue, sum(quantity) AS units FROM cur GROUP BY product_name, category)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name, category NULLS FIRST) AS INTEGER) AS rank,
       product_name, category, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(units AS BIGINT) AS units_sold
FROM p ORDER BY revenue DESC, product_name, category NULLS FIRST LIMIT 10
