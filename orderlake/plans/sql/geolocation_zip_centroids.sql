-- One centroid per postal prefix from distinct in-country points, with the modal city and state.
WITH p AS (SELECT DISTINCT * FROM geolocation
           WHERE geolocation_lat BETWEEN -36 AND 8 AND geolocation_lng BETWEEN -78 AND -32),
m AS (SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
             CAST(count(*) AS BIGINT) AS points FROM p GROUP BY 1),
c AS (SELECT zip_code_prefix, city FROM (
        SELECT geolocation_zip_code_prefix AS zip_code_prefix,
               nullif(trim(regexp_replace(lower(strip_accents(geolocation_city)), '\s+', ' ', 'g')), '') AS city, count(*) AS n
        FROM p GROUP BY 1, 2 HAVING city IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY n DESC, city) = 1),
s AS (SELECT zip_code_prefix, state FROM (
        SELECT geolocation_zip_code_prefix AS zip_code_prefix, nullif(upper(trim(geolocation_state)), '') AS state, count(*) AS n
        FROM p GROUP BY 1, 2 HAVING state IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY n DESC, state) = 1)
SELECT m.*, c.city, s.state FROM m LEFT JOIN c USING (zip_code_prefix) LEFT JOIN s USING (zip_code_prefix)
