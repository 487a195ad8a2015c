SELECT s_suppkey, s_name, count(*) AS n_lines
FROM lineitem own JOIN orders ON o_orderkey = l_orderkey JOIN supplier ON s_suppkey = l_suppkey
WHERE l_returnflag = 'R' AND o_orderstatus = 'F'
  AND EXISTS (FROM lineitem WHERE l_orderkey = own.l_orderkey AND l_suppkey <> own.l_suppkey)
  AND NOT EXISTS (
      FROM lineitem WHERE l_orderkey = own.l_orderkey AND l_suppkey <> own.l_suppkey AND l_returnflag = 'R')
GROUP BY ALL
ORDER BY n_lines DESC, s_name NULLS LAST, s_suppkey
LIMIT 100
