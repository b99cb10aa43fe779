-- Recomputed gross, discount and net per current line and whether the stored amounts match.
WITH cur AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
r AS (SELECT order_id, product_name, CAST(unit_price * quantity AS DECIMAL(18,2)) AS g,
             coalesce(discount_pct, 0) AS pct, gross_amount, coalesce(discount_amount, 0) AS discount_amount, net_amount
      FROM cur),
d AS (SELECT *, CAST(round(g * pct, 2) AS DECIMAL(18,2)) AS dd FROM r)
SELECT order_id, product_name, g AS gross_amount, dd AS discount_amount, CAST(g - dd AS DECIMAL(18,2)) AS net_amount,
       (gross_amount = g AND discount_amount = dd AND net_amount = g - dd) AS amounts_match
FROM d
