-- Per purchase month: mean hours to approval and handoff, mean transit days.
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase, min(order_approved_at) AS approved,
                  min(order_delivered_carrier_date) AS carrier, max(order_delivered_customer_date) AS delivered
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
d AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', purchase) AS DATE)) AS DATE) AS month,
             (epoch(approved) - epoch(purchase)) / 3600.0 AS a, (epoch(carrier) - epoch(approved)) / 3600.0 AS h,
             (epoch(delivered) - epoch(carrier)) / 86400.0 AS t
      FROM o)
SELECT month, CAST(count(*) AS BIGINT) AS orders, avg(a) FILTER (WHERE a >= 0) AS approval_hours,
       avg(h) FILTER (WHERE h >= 0) AS handoff_hours, avg(t) FILTER (WHERE t >= 0) AS transit_days,
       CAST(count(*) FILTER (WHERE a < 0 OR h < 0 OR t < 0) AS BIGINT) AS negative_intervals
FROM d GROUP BY month
