-- Customer records whose standardized city differs from their prefix's modal city.
WITH s AS (SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
                  nullif(trim(regexp_replace(lower(strip_accents(customer_city)), '\s+', ' ', 'g')), '') AS customer_city,
                  nullif(upper(trim(customer_state)), '') AS customer_state
           FROM shop_customers),
sc AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST,
         customer_city NULLS LAST, customer_zip_code_prefix NULLS LAST, customer_state NULLS LAST) = 1),
p AS (SELECT DISTINCT * FROM geolocation
      WHERE geolocation_lat BETWEEN -36 AND 8 AND geolocation_lng BETWEEN -78 AND -32),
gc AS (SELECT zip, city FROM (
         SELECT geolocation_zip_code_prefix AS zip,
                nullif(trim(regexp_replace(lower(strip_accents(geolocation_city)), '\s+', ' ', 'g')), '') AS city, count(*) AS n
         FROM p GROUP BY 1, 2 HAVING city IS NOT NULL)
       QUALIFY row_number() OVER (PARTITION BY zip ORDER BY n DESC, city) = 1)
SELECT sc.customer_id, sc.customer_zip_code_prefix AS zip_code_prefix, sc.customer_city, gc.city AS geo_city
FROM sc JOIN gc ON gc.zip = sc.customer_zip_code_prefix
WHERE sc.customer_city IS NOT NULL AND sc.customer_city <> gc.city
