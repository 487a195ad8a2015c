SELECT l_partkey, l_suppkey, min(l_extendedprice) AS cost, sum(l_quantity) AS stock
FROM lineitem
WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
GROUP BY ALL
