-- Category pairs bought in the same order, with their lift.
WITH l AS (SELECT DISTINCT * FROM order_items
           WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
b AS (SELECT DISTINCT l.order_id, coalesce(t.product_category_name_english, 'unknown') AS category
      FROM l LEFT JOIN products p USING (product_id)
             LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
cx AS (SELECT category, count(*) AS c FROM b GROUP BY 1),
pr AS (SELECT x.category AS category_a, y.category AS category_b, count(*) AS together
       FROM b x JOIN b y ON x.order_id = y.order_id AND x.category < y.category GROUP BY 1, 2)
SELECT category_a, category_b, CAST(together AS BIGINT) AS orders_together, CAST(a.c AS BIGINT) AS orders_a,
       CAST(bb.c AS BIGINT) AS orders_b, together * (SELECT n FROM n)::DOUBLE / (a.c * bb.c) AS lift
FROM pr JOIN cx a ON a.category = pr.category_a JOIN cx bb ON bb.category = pr.category_b
