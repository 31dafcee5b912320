-- Revenue for every category and customer-state combination with all subtotals.
WITH o AS (SELECT order_id, min(customer_id) AS customer_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM o)),
cs AS (SELECT customer_id, min(upper(trim(customer_state))) AS state FROM shop_customers GROUP BY 1),
j AS (SELECT l.order_id, l.price, coalesce(t.product_category_name_english, 'unknown') AS category,
             coalesce(cs.state, 'unknown') AS state
      FROM l JOIN o USING (order_id) LEFT JOIN cs ON cs.customer_id = o.customer_id
      LEFT JOIN products p USING (product_id)
      LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name)
SELECT category, state, grouping(category) = 1 AS all_categories, grouping(state) = 1 AS all_states,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(CAST(price AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS revenue
FROM j GROUP BY CUBE (category, state)
