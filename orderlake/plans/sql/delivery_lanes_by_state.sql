-- Seller-state to customer-state lanes: orders, deliveries, lateness, days, freight share.
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase, min(customer_id) AS customer_id,
                  max(order_delivered_customer_date) AS delivered_at, max(order_estimated_delivery_date) AS estimate
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM o)),
st AS (SELECT seller_id, min(upper(trim(seller_state))) AS seller_state FROM sellers GROUP BY 1),
cs AS (SELECT customer_id, min(upper(trim(customer_state))) AS state FROM shop_customers GROUP BY 1),
lane AS (SELECT l.order_id, coalesce(st.seller_state, 'unknown') AS seller_state,
                sum(CAST(price AS DECIMAL(12,2))) AS price, sum(CAST(freight_value AS DECIMAL(12,2))) AS freight
         FROM l LEFT JOIN st USING (seller_id) GROUP BY 1, 2)
SELECT lane.seller_state, coalesce(cs.state, 'unknown') AS customer_state, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE o.delivered_at IS NOT NULL) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE o.delivered_at IS NOT NULL AND CAST(timezone('UTC', o.delivered_at) AS DATE)
                                   > CAST(timezone('UTC', o.estimate) AS DATE)) AS BIGINT) AS late_orders,
       avg((epoch(o.delivered_at) - epoch(o.purchase)) / 86400.0) AS avg_days,
       CASE WHEN sum(lane.price) = 0 THEN NULL ELSE CAST(sum(lane.freight) AS DOUBLE) / CAST(sum(lane.price) AS DOUBLE) END AS freight_ratio
FROM lane JOIN o USING (order_id) LEFT JOIN cs ON cs.customer_id = o.customer_id
GROUP BY 1, 2
