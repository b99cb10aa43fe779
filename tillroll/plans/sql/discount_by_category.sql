-- Unweighted mean discount (percent, exact half-away rounding), discount, gross and net per category.
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, unit_price, quantity,
           coalesce(discount_pct, 0) AS discount_pct, gross_amount,
           coalesce(discount_amount, 0) AS discount_amount, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
s AS (SELECT category, CAST(sum(discount_pct * 100) AS HUGEINT) AS pct_hundredths, count(*) AS n,
             sum(discount_amount) AS d, sum(gross_amount) AS g, sum(net_amount) AS r
      FROM cur GROUP BY category)
SELECT category,
       CAST(CAST(sign(pct_hundredths) * ((2 * abs(pct_hundredths) * 100 + n) // (2 * n)) AS DECIMAL(38,2)) * 0.01
            AS DECIMAL(38,2)) AS avg_discount_pct,
       CAST(d AS DECIMAL(28,2)) AS total_discount_given, CAST(g AS DECIMAL(28,2)) AS gross_revenue,
       CAST(r AS DECIMAL(28,2)) AS net_revenue
FROM s ORDER BY total_discount_given DESC, category NULLS FIRST
