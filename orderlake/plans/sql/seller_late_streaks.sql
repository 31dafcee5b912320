-- Per seller: the longest series of late deliveries and the one still running.
WITH o AS (SELECT order_id, max(order_delivered_customer_date) AS delivered_at, max(order_estimated_delivery_date) AS estimate
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING max(order_delivered_customer_date) IS NOT NULL),
d AS (SELECT DISTINCT seller_id, order_id, delivered_at,
             coalesce(CAST(timezone('UTC', delivered_at) AS DATE) > CAST(timezone('UTC', estimate) AS DATE), false) AS late
      FROM order_items JOIN o USING (order_id)),
n AS (SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY seller_id, late ORDER BY delivered_at, order_id) AS series,
             row_number() OVER (PARTITION BY seller_id ORDER BY delivered_at DESC, order_id DESC) AS back
      FROM d WINDOW w AS (PARTITION BY seller_id ORDER BY delivered_at, order_id)),
t AS (SELECT seller_id, series, count(*) AS length, min(delivered_at) AS streak_start, max(delivered_at) AS streak_end, min(back) AS back
      FROM n WHERE late GROUP BY 1, 2),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY length DESC, back DESC) AS rn FROM t) WHERE rn = 1)
SELECT d.seller_id, count(*) AS deliveries, count(*) FILTER (WHERE late) AS late_deliveries, coalesce(any_value(b.length), 0) AS longest_streak,
       any_value(b.streak_start) AS streak_start, any_value(b.streak_end) AS streak_end, coalesce(any_value(c.length), 0) AS current_streak
FROM d LEFT JOIN best b USING (seller_id) LEFT JOIN t c ON c.seller_id = d.seller_id AND c.back = 1
GROUP BY d.seller_id
