-- Per seller: lines, lines handed to the carrier, late handoffs and their share.
WITH o AS (SELECT order_id, min(order_delivered_carrier_date) AS handoff FROM shop_orders
           WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM o))
SELECT seller_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(handoff) AS BIGINT) AS handed_off,
       CAST(count(*) FILTER (WHERE handoff > shipping_limit_date) AS BIGINT) AS late_handoffs,
       CAST(count(*) FILTER (WHERE handoff > shipping_limit_date) AS DOUBLE) / nullif(count(handoff), 0) AS late_share
FROM l JOIN o USING (order_id) GROUP BY seller_id
