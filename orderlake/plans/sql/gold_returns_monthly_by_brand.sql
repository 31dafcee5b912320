-- Returned order lines and their sales value per order month and brand.
WITH lines AS (
    SELECT DISTINCT * FROM lineitem
), sold AS (
    SELECT DATE_TRUNC('month', o_orderdate)::DATE AS month, COALESCE(p_brand, 'unknown') AS brand,
           COALESCE(l_returnflag = 'R', FALSE) AS returned, COALESCE(l_extendedprice * (1 - l_discount), 0) AS amount
    FROM lines JOIN orders ON l_orderkey = o_orderkey LEFT JOIN part ON l_partkey = p_partkey
    WHERE o_orderdate IS NOT NULL
)
SELECT month, brand, COUNT(*) AS lines, COUNT(*) FILTER (returned) AS returned_lines,
       COUNT(*) FILTER (returned) / COUNT(*) AS return_rate, SUM(amount) AS sales_amount,
       COALESCE(SUM(amount) FILTER (returned), 0) AS returned_amount
FROM sold
GROUP BY month, brand
