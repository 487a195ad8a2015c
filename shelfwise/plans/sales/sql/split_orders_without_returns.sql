SELECT year(o_orderdate)::INT AS order_year, count(DISTINCT o_orderkey) AS n_orders,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM orders JOIN lineitem ON l_orderkey = o_orderkey
WHERE (SELECT count(DISTINCT l_suppkey) FROM lineitem WHERE l_orderkey = o_orderkey) > 1
  AND NOT EXISTS (FROM lineitem WHERE l_orderkey = o_orderkey AND l_returnflag = 'R')
GROUP BY order_year
