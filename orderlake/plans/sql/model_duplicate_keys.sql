-- Key uniqueness of every raw source.
SELECT 'shop_orders' AS table_name, ['order_id'] AS key_columns, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS BIGINT) AS surplus_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_key_rows
FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, ['customer_id'] AS key_columns, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shop_customers)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shop_customers)) AS BIGINT) AS surplus_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_key_rows
FROM shop_customers
UNION ALL
SELECT 'order_items' AS table_name, ['order_id', 'order_item_id'] AS key_columns, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items)) AS BIGINT) AS surplus_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL) AS BIGINT) AS null_key_rows
FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, ['order_id', 'payment_sequential'] AS key_columns, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments)) AS BIGINT) AS surplus_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL OR payment_sequential IS NULL) AS BIGINT) AS null_key_rows
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, ['review_id'] AS key_columns, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews)) AS BIGINT) AS surplus_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS null_key_rows
FROM order_reviews
UNION ALL
SELECT 'customer_updates' AS table_name, ['change_id'] AS key_columns, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT change_id FROM customer_updates)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT change_id FROM customer_updates)) AS BIGINT) AS surplus_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_updates)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE change_id IS NULL) AS BIGINT) AS null_key_rows
FROM customer_updates
UNION ALL
SELECT 'products' AS table_name, ['product_id'] AS key_columns, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)) AS BIGINT) AS surplus_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_key_rows
FROM products
UNION ALL
SELECT 'sellers' AS table_name, ['seller_id'] AS key_columns, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers)) AS BIGINT) AS surplus_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS null_key_rows
FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, ['geolocation_zip_code_prefix'] AS key_columns, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM geolocation)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM geolocation)) AS BIGINT) AS surplus_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS BIGINT) AS null_key_rows
FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, ['product_category_name'] AS key_columns, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM category_translation)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM category_translation)) AS BIGINT) AS surplus_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS null_key_rows
FROM category_translation
