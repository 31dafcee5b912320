-- Great-circle km between seller and customer prefix centroids per order and seller.
WITH o AS (SELECT order_id, min(customer_id) AS customer_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
pairs AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE order_id IN (SELECT order_id FROM o)),
cz AS (SELECT customer_id, min(customer_zip_code_prefix) AS zip FROM shop_customers GROUP BY 1),
sz AS (SELECT seller_id, min(seller_zip_code_prefix) AS zip FROM sellers GROUP BY 1),
g AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
      FROM (SELECT DISTINCT * FROM geolocation
            WHERE geolocation_lat BETWEEN -36 AND 8 AND geolocation_lng BETWEEN -78 AND -32) GROUP BY 1)
SELECT p.order_id, p.seller_id, cz.zip AS customer_zip, sz.zip AS seller_zip,
       2 * 6371.0 * asin(sqrt(pow(sin(radians(gc.lat - gs.lat) / 2), 2)
                              + cos(radians(gs.lat)) * cos(radians(gc.lat)) * pow(sin(radians(gc.lng - gs.lng) / 2), 2))) AS distance_km
FROM pairs p JOIN o USING (order_id) JOIN cz ON cz.customer_id = o.customer_id JOIN sz USING (seller_id)
JOIN g gc ON gc.zip = cz.zip JOIN g gs ON gs.zip = sz.zip
