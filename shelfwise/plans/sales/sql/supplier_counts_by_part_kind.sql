SELECT p_brand, p_type, p_size, count(DISTINCT l_suppkey) AS suppliers
FROM lineitem JOIN part ON p_partkey = l_partkey
WHERE p_size IN (3, 9, 14, 19, 23, 36, 45, 49) AND l_suppkey IS NOT NULL
  AND l_suppkey NOT IN (SELECT s_suppkey FROM supplier WHERE s_acctbal < 0)
GROUP BY ALL
