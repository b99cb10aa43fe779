-- Gap and length check of the overall and per-category monthly series.
WITH cur AS (
    SELECT order_id, order_date, customer_id, lower(trim(region)) AS region, product_name,
           lower(trim(category)) AS category, unit_price, quantity,
           coalesce(discount_pct, 0) AS discount_pct, gross_amount,
           coalesce(discount_amount, 0) AS discount_amount, net_amount
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_name ORDER BY received_at DESC) = 1
),
m AS (SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS series_key, CAST(date_trunc('month', order_date) AS DATE) AS month FROM cur
      UNION ALL
      SELECT 'category', category, CAST(date_trunc('month', order_date) AS DATE) FROM cur),
s AS (SELECT scope, series_key, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS months
      FROM m GROUP BY scope, series_key)
SELECT scope, series_key, first_month, last_month, CAST(months AS BIGINT) AS months,
       CAST(datediff('month', first_month, last_month) + 1 - months AS BIGINT) AS missing_months,
       (datediff('month', first_month, last_month) + 1 - months = 0 AND months >= 24) AS usable
FROM s
