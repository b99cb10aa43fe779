-- Orders that hold both of two products, and their number against what chance would give.
WITH l AS (SELECT DISTINCT order_id, product_name FROM order_lines),
n AS (SELECT count(DISTINCT order_id) AS n FROM l),
p AS (SELECT product_name, count(*) AS orders FROM l GROUP BY product_name),
t AS (SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_name < b.product_name GROUP BY ALL)
SELECT product_a, product_b, t.orders, CAST(t.orders * n.n AS DOUBLE) / (CAST(pa.orders AS DOUBLE) * pb.orders) AS lift
FROM t CROSS JOIN n JOIN p pa ON pa.product_name = product_a JOIN p pb ON pb.product_name = product_b
