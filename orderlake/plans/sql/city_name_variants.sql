-- Standardized city names with several raw spellings across the four city columns.
WITH v AS (SELECT customer_city AS raw FROM shop_customers UNION ALL SELECT seller_city FROM sellers
           UNION ALL SELECT geolocation_city FROM geolocation UNION ALL SELECT customer_city FROM customer_updates),
k AS (SELECT raw, count(*) AS n, nullif(trim(regexp_replace(lower(strip_accents(raw)), '\s+', ' ', 'g')), '') AS city_key
      FROM v WHERE raw IS NOT NULL GROUP BY raw)
SELECT city_key, list_sort(list(raw)) AS spellings, CAST(sum(n) AS BIGINT) AS occurrences
FROM k WHERE city_key IS NOT NULL GROUP BY city_key HAVING count(*) >= 2
