-- Unbroken runs of one unit price per product, by order date and order id.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
n AS (
    SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY order_date, order_id)
              - row_number() OVER (PARTITION BY product_name, unit_price ORDER BY order_date, order_id) AS island,
           row_number() OVER (PARTITION BY product_name ORDER BY order_date, order_id) AS place
    FROM cur
),
r AS (
    SELECT product_name, unit_price, min(place) AS place, min(order_date) AS first_date, max(order_date) AS last_date,
           sum(quantity) AS units, sum(net_amount) AS revenue
    FROM n GROUP BY product_name, unit_price, island
)
SELECT product_name, CAST(row_number() OVER (PARTITION BY product_name ORDER BY place) AS INTEGER) AS period, unit_price,
       first_date, last_date, CAST(units AS BIGINT) AS units_sold, CAST(revenue AS DECIMAL(28,2)) AS revenue
FROM r
