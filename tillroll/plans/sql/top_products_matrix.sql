-- The category / product matrix over the ten products with the highest revenue.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
top AS (SELECT product_name FROM cur GROUP BY 1 ORDER BY sum(net_amount) DESC, product_name LIMIT 10),
l AS (SELECT lower(trim(category)) AS category, product_name, net_amount, quantity FROM cur WHERE product_name IN (SELECT product_name FROM top))
SELECT CASE grouping(category, product_name) WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, product_name, CAST(sum(net_amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM l GROUP BY ROLLUP (category, product_name)
