-- Lines of known orders with the names of the rules they fail.
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS order_time FROM shop_orders
           WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM o))
SELECT l.*, o.order_time,
       list_filter([CASE WHEN coalesce(shipping_limit_date >= order_time, false) THEN NULL ELSE 'limit_before_purchase' END,
                    CASE WHEN coalesce(price > 0, false) THEN NULL ELSE 'non_positive_price' END,
                    CASE WHEN coalesce(freight_value >= 0, false) THEN NULL ELSE 'negative_freight' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM l JOIN o USING (order_id)
