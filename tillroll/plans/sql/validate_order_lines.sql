-- Every distinct raw row with each validation rule it breaks.
WITH d AS (SELECT DISTINCT ON (order_id, product_name, received_at) * FROM order_lines),
f AS (SELECT *, max(received_at) OVER (PARTITION BY order_id, product_name) AS latest FROM d)
SELECT order_id, product_name, received_at, 'null_customer' AS rule FROM f WHERE customer_id IS NULL
UNION ALL SELECT order_id, product_name, received_at, 'null_region' FROM f WHERE region IS NULL
UNION ALL SELECT order_id, product_name, received_at, 'null_category' FROM f WHERE category IS NULL
UNION ALL SELECT order_id, product_name, received_at, 'gross_mismatch' FROM f WHERE gross_amount <> unit_price * quantity
UNION ALL SELECT order_id, product_name, received_at, 'discount_mismatch' FROM f
    WHERE NOT ((discount_amount IS NULL AND discount_pct IS NULL)
               OR (discount_amount IS NOT NULL AND discount_pct IS NOT NULL
                   AND discount_amount = round(gross_amount * discount_pct, 2)))
UNION ALL SELECT order_id, product_name, received_at, 'net_mismatch' FROM f
    WHERE net_amount <> gross_amount - coalesce(discount_amount, 0)
UNION ALL SELECT order_id, product_name, received_at, 'superseded' FROM f WHERE received_at < latest
