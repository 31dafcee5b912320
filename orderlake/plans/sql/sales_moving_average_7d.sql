-- Seven-day trailing revenue over a gap-free calendar of sales dates.
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase FROM shop_orders
           WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM o)),
d AS (SELECT CAST(timezone('UTC', o.purchase) AS DATE) AS sales_date,
             CAST(sum(CAST(l.price AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS revenue
      FROM l JOIN o USING (order_id) GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY)) AS DATE) AS sales_date FROM d),
f AS (SELECT cal.sales_date, coalesce(d.revenue, 0) AS revenue FROM cal LEFT JOIN d USING (sales_date))
SELECT sales_date, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY sales_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS revenue_7d,
       CAST(sum(revenue) OVER (ORDER BY sales_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7.0 AS avg_7d
FROM f
