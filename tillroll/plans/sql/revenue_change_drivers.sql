-- Revenue per month and category against a year earlier, split into volume, price, discount and range effects.
WITH cur AS (
    SELECT *, date_trunc('month', order_date) AS month, lower(trim(category)) AS cat FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
s AS (
    SELECT month, cat, product_name, sum(quantity) AS q, sum(gross_amount) AS g, sum(net_amount) AS r
    FROM cur GROUP BY ALL
),
p AS (
    SELECT coalesce(n.month, b.month + INTERVAL 12 MONTH) AS month, coalesce(n.cat, b.cat) AS cat,
           coalesce(n.q, 0)::DOUBLE AS q1, coalesce(n.g, 0)::DOUBLE AS g1, coalesce(n.r, 0) AS r1,
           coalesce(b.q, 0)::DOUBLE AS q0, coalesce(b.g, 0)::DOUBLE AS g0, coalesce(b.r, 0) AS r0
    FROM s AS n FULL JOIN s AS b
      ON b.month + INTERVAL 12 MONTH = n.month AND b.product_name = n.product_name AND b.cat IS NOT DISTINCT FROM n.cat
),
e AS (SELECT *, q1 > 0 AND q0 > 0 AND g0 > 0 AS lasting, r0::DOUBLE AS d0, r1::DOUBLE AS d1 FROM p)
SELECT month::DATE AS month, cat AS category, sum(r1)::DECIMAL(28,2) AS revenue, sum(r0)::DECIMAL(28,2) AS revenue_year_before,
       round(coalesce(sum((q1 - q0) * d0 / q0) FILTER (lasting), 0), 6) AS volume_effect,
       round(coalesce(sum((g1 - q1 * g0 / q0) * d0 / g0) FILTER (lasting), 0), 6) AS price_effect,
       round(coalesce(sum(d1 - g1 * d0 / g0) FILTER (lasting), 0), 6) AS discount_effect,
       round(coalesce(sum(d1 - d0) FILTER (NOT lasting), 0), 6) AS range_effect
FROM e
WHERE month >= (SELECT min(month) + INTERVAL 12 MONTH FROM cur) AND month <= (SELECT max(month) FROM cur)
GROUP BY 1, 2
