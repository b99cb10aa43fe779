-- Arrivals per export file: rows, rows replaced by a later re-send from any file, and days after the order.
WITH v AS (
    SELECT source_file, received_at, CAST(timezone('UTC', received_at) AS DATE) - order_date AS delay,
           max(received_at) OVER (PARTITION BY order_id, product_name) AS latest
    FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_id, product_name, received_at) = 1
)
SELECT source_file, count(*) AS rows_received, count(*) FILTER (received_at < latest) AS superseded_rows,
       avg(delay)::DOUBLE AS avg_delay_days, max(delay)::INTEGER AS max_delay_days
FROM v GROUP BY source_file
