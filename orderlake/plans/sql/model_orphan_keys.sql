-- Every reference between raw sources: orphan keys, rows holding them, NULL rows.
SELECT 'shop_orders.customer_id' AS child, 'shop_customers.customer_id' AS parent,
       CAST(count(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers p WHERE p.customer_id = c.customer_id)) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers p WHERE p.customer_id = c.customer_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows
FROM shop_orders c
UNION ALL
SELECT 'order_items.order_id' AS child, 'shop_orders.order_id' AS parent,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows
FROM order_items c
UNION ALL
SELECT 'order_payments.order_id' AS child, 'shop_orders.order_id' AS parent,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows
FROM order_payments c
UNION ALL
SELECT 'order_reviews.order_id' AS child, 'shop_orders.order_id' AS parent,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows
FROM order_reviews c
UNION ALL
SELECT 'order_items.product_id' AS child, 'products.product_id' AS parent,
       CAST(count(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows
FROM order_items c
UNION ALL
SELECT 'order_items.seller_id' AS child, 'sellers.seller_id' AS parent,
       CAST(count(DISTINCT seller_id) FILTER (WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS null_rows
FROM order_items c
UNION ALL
SELECT 'products.product_category_name' AS child, 'category_translation.product_category_name' AS parent,
       CAST(count(DISTINCT product_category_name) FILTER (WHERE product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_translation p WHERE p.product_category_name = c.product_category_name)) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_translation p WHERE p.product_category_name = c.product_category_name)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS null_rows
FROM products c
UNION ALL
SELECT 'customer_updates.customer_unique_id' AS child, 'shop_customers.customer_unique_id' AS parent,
       CAST(count(DISTINCT customer_unique_id) FILTER (WHERE customer_unique_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers p WHERE p.customer_unique_id = c.customer_unique_id)) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE customer_unique_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers p WHERE p.customer_unique_id = c.customer_unique_id)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) AS null_rows
FROM customer_updates c
UNION ALL
SELECT 'shop_customers.customer_zip_code_prefix' AS child, 'geolocation.geolocation_zip_code_prefix' AS parent,
       CAST(count(DISTINCT customer_zip_code_prefix) FILTER (WHERE customer_zip_code_prefix IS NOT NULL AND NOT EXISTS (SELECT 1 FROM geolocation p WHERE p.geolocation_zip_code_prefix = c.customer_zip_code_prefix)) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NOT NULL AND NOT EXISTS (SELECT 1 FROM geolocation p WHERE p.geolocation_zip_code_prefix = c.customer_zip_code_prefix)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS BIGINT) AS null_rows
FROM shop_customers c
UNION ALL
SELECT 'sellers.seller_zip_code_prefix' AS child, 'geolocation.geolocation_zip_code_prefix' AS parent,
       CAST(count(DISTINCT seller_zip_code_prefix) FILTER (WHERE seller_zip_code_prefix IS NOT NULL AND NOT EXISTS (SELECT 1 FROM geolocation p WHERE p.geolocation_zip_code_prefix = c.seller_zip_code_prefix)) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE seller_zip_code_prefix IS NOT NULL AND NOT EXISTS (SELECT 1 FROM geolocation p WHERE p.geolocation_zip_code_prefix = c.seller_zip_code_prefix)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS BIGINT) AS null_rows
FROM sellers c
