-- Silver order lines: collapsed, validated, with English category and seller state.
WITH d AS (SELECT DISTINCT * FROM order_items),
k AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY price DESC NULLS LAST,
               product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_date NULLS LAST, freight_value NULLS LAST) AS rn
        FROM d) WHERE rn = 1),
v AS (SELECT * FROM k
      WHERE product_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)
        AND order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
        AND NOT coalesce(price <= 0, false) AND NOT coalesce(freight_value < 0, false))
SELECT v.order_id, v.order_item_id, v.product_id, v.seller_id, v.shipping_limit_date,
       CAST(v.price AS DECIMAL(12,2)) AS price, CAST(v.freight_value AS DECIMAL(12,2)) AS freight_value,
       t.product_category_name_english, s.seller_state
FROM v LEFT JOIN products p USING (product_id)
       LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
       LEFT JOIN (SELECT seller_id, min(nullif(upper(trim(seller_state)), '')) AS seller_state FROM sellers GROUP BY 1) s
         USING (seller_id)
