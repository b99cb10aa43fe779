-- Six-month fixed-weight Holt-Winters forecast per normalised region (regions with 24+ months).
WITH RECURSIVE cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
m AS (SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net_amount) AS revenue FROM cur GROUP BY 1, 2),
g AS (SELECT region, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m GROUP BY region),
y AS (SELECT g.region, row_number() OVER (PARTITION BY g.region ORDER BY g.month) AS t, g.month,
             CAST(coalesce(m.revenue, 0) AS DOUBLE) AS v
      FROM g LEFT JOIN m ON g.region IS NOT DISTINCT FROM m.region AND g.month = m.month),
init AS (SELECT region, avg(v) FILTER (WHERE t <= 12) AS m1, avg(v) FILTER (WHERE t BETWEEN 13 AND 24) AS m2,
                max(t) AS n, max(month) AS last_month FROM y GROUP BY region HAVING max(t) >= 24),
st0 AS (SELECT region, (m2 - m1) / 12 AS b0, m1 - 6.5 * ((m2 - m1) / 12) AS l0 FROM init),
seas AS (SELECT y.region, list(v - l0 - t * b0 ORDER BY t) AS s
         FROM y JOIN st0 ON y.region IS NOT DISTINCT FROM st0.region WHERE t <= 12 GROUP BY y.region),
rec AS (
    SELECT st0.region, 0 AS t, l0 AS l, b0 AS b, s FROM st0 JOIN seas ON st0.region IS NOT DISTINCT FROM seas.region
    UNION ALL
    SELECT r.region, r.t + 1,
           0.4 * (y.v - r.s[(r.t % 12) + 1]) + 0.6 * (r.l + r.b),
           0.1 * ((0.4 * (y.v - r.s[(r.t % 12) + 1]) + 0.6 * (r.l + r.b)) - r.l) + 0.9 * r.b,
           list_transform(r.s, lambda x, j: CASE WHEN j = (r.t % 12) + 1 THEN 0.2 * (y.v - r.l - r.b) + 0.8 * x ELSE x END)
    FROM rec r JOIN y ON y.region IS NOT DISTINCT FROM r.region AND y.t = r.t + 1
)
SELECT init.region, CAST(init.last_month + to_months(CAST(h AS INTEGER)) AS DATE) AS month,
       rec.l + h * rec.b + rec.s[((init.n + h - 1) % 12) + 1] AS revenue
FROM rec JOIN init ON rec.region IS NOT DISTINCT FROM init.region AND rec.t = init.n, range(1, 7) AS hs(h)
