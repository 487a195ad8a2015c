WITH bought AS (
    SELECT o_custkey, l_returnflag FROM orders JOIN lineitem ON l_orderkey = o_orderkey WHERE year(l_shipdate) = 2000
)
SELECT c_mktsegment, count(*) AS customers, avg(c_acctbal) AS mean_balance
FROM customer
WHERE EXISTS (FROM bought WHERE o_custkey = c_custkey AND l_returnflag = 'A')
  AND (EXISTS (FROM bought WHERE o_custkey = c_custkey AND l_returnflag = 'N')
       OR EXISTS (FROM bought WHERE o_custkey = c_custkey AND l_returnflag = 'R'))
GROUP BY c_mktsegment
