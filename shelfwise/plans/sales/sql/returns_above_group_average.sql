SELECT c_custkey, c_nationkey, sum(l_extendedprice) AS total_return,
       avg(total_return) OVER (PARTITION BY c_nationkey) AS nation_mean
FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
WHERE l_returnflag = 'R' AND year(l_shipdate) = 2000 AND c_nationkey IS NOT NULL
GROUP BY c_custkey, c_nationkey
QUALIFY total_return > 1.2 * nation_mean
