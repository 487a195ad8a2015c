SELECT o_orderkey, c_custkey, c_name, o_orderdate, o_totalprice, sum(l_quantity) AS total_quantity,
       count(*) AS n_lines
FROM customer JOIN orders ON o_custkey = c_custkey JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY ALL
HAVING total_quantity > 300
ORDER BY o_totalprice DESC NULLS LAST, o_orderdate NULLS LAST, o_orderkey
LIMIT 100
