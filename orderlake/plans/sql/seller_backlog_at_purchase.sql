-- Per order and seller: the seller's earlier orders not yet handed to the carrier.
WITH s AS (SELECT order_id, nullif(lower(trim(order_status)), '') AS status FROM shop_orders WHERE order_id IS NOT NULL),
r AS (SELECT *, CASE WHEN status IS NULL THEN -1 WHEN status = 'created' THEN 1 WHEN status = 'approved' THEN 2
                     WHEN status = 'invoiced' THEN 3 WHEN status = 'processing' THEN 4 WHEN status = 'shipped' THEN 5
                     WHEN status = 'delivered' THEN 6 WHEN status IN ('canceled', 'unavailable') THEN 7 ELSE 0 END AS rnk FROM s),
lost AS (SELECT order_id FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rnk DESC, status ASC NULLS LAST) AS rn FROM r)
         WHERE rn = 1 AND status IN ('canceled', 'unavailable')),
o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase, min(order_delivered_carrier_date) AS handoff
      FROM shop_orders WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM lost) GROUP BY 1),
so AS (SELECT DISTINCT order_id, seller_id, purchase, handoff FROM order_items JOIN o USING (order_id))
SELECT a.order_id, a.seller_id, a.purchase, count(b.order_id) AS open_orders
FROM so a LEFT JOIN so b ON a.seller_id = b.seller_id AND b.purchase < a.purchase AND (b.handoff IS NULL OR b.handoff > a.purchase)
GROUP BY ALL
