SELECT p_partkey, s_suppkey, s_name, n_name, s_acctbal, cost
FROM {{supplier_offers}}
JOIN part ON p_partkey = l_partkey
JOIN supplier ON s_suppkey = l_suppkey
JOIN nation ON n_nationkey = s_nationkey
JOIN region ON r_regionkey = n_regionkey
WHERE p_size = 15 AND r_name = 'EUROPE'
QUALIFY cost = min(cost) OVER (PARTITION BY p_partkey)
ORDER BY s_acctbal DESC NULLS LAST, n_name, s_name NULLS LAST, p_partkey, s_suppkey
LIMIT 100
