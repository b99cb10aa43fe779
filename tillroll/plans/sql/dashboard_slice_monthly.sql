-- Monthly revenue of lines dated 2022-01-01..2024-12-31 in region overseas and categories audio, games; gaps as 0.
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, unit_price, quantity,
           coalesce(discount_pct, 0) AS discount_pct, gross_amount,
           coalesce(discount_amount, 0) AS discount_amount, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
s AS (SELECT * FROM cur WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
      AND region IN ('overseas') AND category IN ('audio', 'games')),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net_amount) AS revenue FROM s GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT g.month, CAST(coalesce(m.revenue, 0) AS DECIMAL(28,2)) AS revenue FROM g LEFT JOIN m USING (month) ORDER BY 1
