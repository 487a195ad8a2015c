SELECT o_orderkey, o_orderdate, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM customer JOIN orders ON o_custkey = c_custkey JOIN lineitem ON l_orderkey = o_orderkey
WHERE c_mktsegment = 'BUILDING' AND o_orderdate::DATE < DATE '1995-03-15' AND l_shipdate::DATE > DATE '1995-03-15'
GROUP BY o_orderkey, o_orderdate
ORDER BY round(revenue, 4) DESC NULLS LAST, o_orderdate, o_orderkey
LIMIT 10
