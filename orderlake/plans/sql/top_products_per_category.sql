-- Ten highest-revenue products per English category.
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM o)),
c AS (SELECT l.*, coalesce(t.product_category_name_english, 'unknown') AS category
      FROM l LEFT JOIN products p USING (product_id)
             LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name),
g AS (SELECT category, product_id, CAST(sum(CAST(price AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS revenue,
             CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
      FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, items DESC, product_id) AS rank FROM g)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, revenue, items, orders FROM r WHERE rank <= 10
