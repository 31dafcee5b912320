-- Monthly sales per English category with the category's share of the month's revenue.
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase FROM shop_orders
           WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM o)),
c AS (SELECT l.*, coalesce(t.product_category_name_english, 'unknown') AS category
      FROM l LEFT JOIN products p USING (product_id)
             LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name),
m AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', o.purchase) AS DATE)) AS DATE) AS month, category,
             CAST(count(DISTINCT c.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS items,
             CAST(sum(CAST(c.price AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS revenue
      FROM c JOIN o USING (order_id) GROUP BY 1, 2)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY month) = 0 THEN NULL
               ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS share_of_month
FROM m
