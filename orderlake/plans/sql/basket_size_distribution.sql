-- Orders by number of lines, with distinct products and multi-seller orders.
WITH l AS (SELECT DISTINCT * FROM order_items
           WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
b AS (SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS products, count(DISTINCT seller_id) AS sellers,
             sum(CAST(price AS DECIMAL(12,2))) AS revenue FROM l GROUP BY 1)
SELECT CAST(lines AS INTEGER) AS lines, CAST(count(*) AS BIGINT) AS orders, avg(products) AS avg_products,
       CAST(count(*) FILTER (WHERE sellers >= 2) AS BIGINT) AS multi_seller_orders,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM b GROUP BY lines
