-- Product pairs found together in at least two baskets, with support, confidence and lift.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
px AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
pr AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, CAST(together AS BIGINT) AS orders_together,
       together / (SELECT n FROM n)::DOUBLE AS support,
       together / a.c::DOUBLE AS confidence_a_to_b,
       (together / (SELECT n FROM n)::DOUBLE) / ((a.c / (SELECT n FROM n)::DOUBLE) * (bb.c / (SELECT n FROM n)::DOUBLE)) AS lift
FROM pr JOIN px a ON a.product_id = pr.product_a JOIN px bb ON bb.product_id = pr.product_b
