-- Order items: current lines with product id and line number by product name within the order.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
p AS (SELECT product_name, row_number() OVER (ORDER BY min(order_date), product_name) AS product_id FROM cur GROUP BY product_name)
SELECT c.order_id, CAST(row_number() OVER (PARTITION BY c.order_id ORDER BY c.product_name) AS BIGINT) AS order_item_id,
       CAST(p.product_id AS BIGINT) AS product_id, c.quantity, coalesce(c.discount_pct, 0) AS discount_pct,
       c.gross_amount, coalesce(c.discount_amount, 0) AS discount_amount, c.net_amount
FROM cur c LEFT JOIN p USING (product_name)
