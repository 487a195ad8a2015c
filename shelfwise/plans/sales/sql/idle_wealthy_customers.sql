SELECT c_nationkey, count(*) AS customers, sum(c_acctbal) AS total_balance
FROM customer
WHERE c_acctbal > (SELECT avg(c_acctbal) FROM customer WHERE c_acctbal > 0)
  AND NOT EXISTS (FROM orders WHERE o_custkey = c_custkey AND o_orderdate >= DATE '2001-01-01')
GROUP BY c_nationkey
