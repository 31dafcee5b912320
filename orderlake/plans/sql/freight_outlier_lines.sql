-- Lines whose freight exceeds three times the exact median freight of their category.
WITH l AS (SELECT DISTINCT * FROM order_items
           WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
c AS (SELECT l.*, coalesce(t.product_category_name_english, 'unknown') AS category
      FROM l LEFT JOIN products p USING (product_id)
             LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name),
m AS (SELECT category, median(freight_value) AS category_median FROM c GROUP BY 1)
SELECT order_id, order_item_id, product_id, category, freight_value, category_median
FROM c JOIN m USING (category) WHERE freight_value > 3 * category_median
