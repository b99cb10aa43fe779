-- Every day of the whole calendar years spanned by order dates.
WITH s AS (SELECT year(min(order_date)) AS y1, year(max(order_date)) AS y2 FROM order_lines),
d AS (SELECT CAST(unnest(generate_series(make_date(y1, 1, 1), make_date(y2, 12, 31), INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(date_trunc('month', day) AS DATE) AS month_start
FROM d
