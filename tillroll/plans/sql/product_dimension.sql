-- Products from current lines: first category and price, ids by first sale date then name.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
p AS (SELECT product_name, min(order_date) AS first_sold,
             arg_min_null(lower(trim(category)), (order_date, order_id)) AS category,
             arg_min_null(unit_price, (order_date, order_id)) AS unit_price
      FROM cur GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY first_sold, product_name) AS BIGINT) AS product_id, product_name, category, unit_price
FROM p
