-- Silver orders: standardized status, one survivor per order id, valid rows with person and state.
WITH s AS (SELECT order_id, customer_id, nullif(lower(trim(order_status)), '') AS order_status, order_purchase_timestamp,
                  order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
           FROM shop_orders),
r AS (SELECT *, (order_purchase_timestamp IS NOT NULL)::INT + (order_approved_at IS NOT NULL)::INT
                + (order_delivered_carrier_date IS NOT NULL)::INT + (order_delivered_customer_date IS NOT NULL)::INT
                + (order_estimated_delivery_date IS NOT NULL)::INT AS filled,
             CASE WHEN order_status IS NULL THEN -1 WHEN order_status = 'created' THEN 1 WHEN order_status = 'approved' THEN 2
                  WHEN order_status = 'invoiced' THEN 3 WHEN order_status = 'processing' THEN 4
                  WHEN order_status = 'shipped' THEN 5 WHEN order_status = 'delivered' THEN 6
                  WHEN order_status IN ('canceled', 'unavailable') THEN 7 ELSE 0 END AS rnk
      FROM s WHERE order_id IS NOT NULL),
k AS (SELECT * EXCLUDE (filled, rnk, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY filled DESC, rnk DESC, order_status NULLS LAST,
               customer_id NULLS LAST, order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
               order_delivered_carrier_date NULLS FIRST, order_delivered_customer_date NULLS FIRST,
               order_estimated_delivery_date NULLS FIRST) AS rn FROM r) WHERE rn = 1),
v AS (SELECT * FROM k
      WHERE customer_id IS NOT NULL
        AND order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
        AND NOT coalesce(order_approved_at < order_purchase_timestamp, false)
        AND NOT coalesce(order_delivered_carrier_date < order_purchase_timestamp, false)
        AND NOT coalesce(order_delivered_customer_date < order_purchase_timestamp, false)),
c AS (SELECT customer_id, min(customer_unique_id) AS customer_unique_id, min(nullif(upper(trim(customer_state)), '')) AS customer_state
      FROM shop_customers GROUP BY 1)
SELECT v.*, c.customer_unique_id, c.customer_state FROM v LEFT JOIN c USING (customer_id)
