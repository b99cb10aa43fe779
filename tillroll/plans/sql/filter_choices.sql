-- Values the dashboard filters offer, over all rows of order_lines.
SELECT 'first_date' AS field, strftime(min(order_date), '%Y-%m-%d') AS value FROM order_lines
UNION ALL SELECT 'last_date', strftime(max(order_date), '%Y-%m-%d') FROM order_lines
UNION ALL SELECT DISTINCT 'region', lower(trim(region)) FROM order_lines WHERE region IS NOT NULL
UNION ALL SELECT DISTINCT 'category', lower(trim(category)) FROM order_lines WHERE category IS NOT NULL
