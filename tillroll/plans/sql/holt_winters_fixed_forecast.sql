-- Six-month additive Holt-Winters forecast (alpha 0.4, beta 0.1, gamma 0.2) of gap-filled monthly revenue.
-- Start: b0 = (m2 - m1) / 12, l0 = m1 - 6.5 * b0, s[i - 12] = y[i] - l0 - i * b0 (m1, m2: means of years 1 and 2).
WITH RECURSIVE cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net_amount) AS revenue FROM cur GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
y AS (SELECT row_number() OVER (ORDER BY g.month) AS t, g.month, CAST(coalesce(m.revenue, 0) AS DOUBLE) AS v
      FROM g LEFT JOIN m USING (month)),
init AS (SELECT avg(v) FILTER (WHERE t <= 12) AS m1, avg(v) FILTER (WHERE t BETWEEN 13 AND 24) AS m2,
                max(t) AS n, max(month) AS last_month FROM y),
st0 AS (SELECT (m2 - m1) / 12 AS b0, m1 - 6.5 * ((m2 - m1) / 12) AS l0 FROM init),
seas AS (SELECT list(v - l0 - t * b0 ORDER BY t) AS s FROM y, st0 WHERE t <= 12),
rec AS (
    SELECT 0 AS t, l0 AS l, b0 AS b, s FROM st0, seas
    UNION ALL
    SELECT r.t + 1,
           0.4 * (y.v - r.s[(r.t % 12) + 1]) + 0.6 * (r.l + r.b),
           0.1 * ((0.4 * (y.v - r.s[(r.t % 12) + 1]) + 0.6 * (r.l + r.b)) - r.l) + 0.9 * r.b,
           list_transform(r.s, lambda x, j: CASE WHEN j = (r.t % 12) + 1 THEN 0.2 * (y.v - r.l - r.b) + 0.8 * x ELSE x END)
    FROM rec r JOIN y ON y.t = r.t + 1
)
SELECT CAST(init.last_month + to_months(CAST(h AS INTEGER)) AS DATE) AS month,
       rec.l + h * rec.b + rec.s[((init.n + h - 1) % 12) + 1] AS revenue
FROM rec, init, range(1, 7) AS hs(h)
WHERE rec.t = init.n AND init.n >= 24
