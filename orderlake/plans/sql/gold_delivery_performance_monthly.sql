-- Monthly delivered and late orders, late share, mean and median delivery days.
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase, max(order_delivered_customer_date) AS delivered_at,
                  max(order_estimated_delivery_date) AS estimate
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
d AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', purchase) AS DATE)) AS DATE) AS month,
             (epoch(delivered_at) - epoch(purchase)) / 86400.0 AS days,
             CAST(timezone('UTC', delivered_at) AS DATE) > CAST(timezone('UTC', estimate) AS DATE) AS late
      FROM o WHERE delivered_at IS NOT NULL)
SELECT month, CAST(count(*) AS BIGINT) AS delivered_orders, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_share,
       avg(days) AS avg_days, median(days) AS median_days
FROM d GROUP BY month
