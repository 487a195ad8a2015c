SELECT p_type, p_partkey, sum(l_extendedprice * (1 - l_discount)) AS revenue,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY p_type), 0) AS percent_of_type
FROM lineitem JOIN part ON p_partkey = l_partkey
WHERE year(l_shipdate) = 1999 AND p_type IS NOT NULL
GROUP BY p_type, p_partkey
