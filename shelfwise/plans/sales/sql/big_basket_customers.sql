SELECT c_custkey, c_name, count(*) AS baskets, max(n_lines) AS largest_basket
FROM (SELECT l_orderkey, count(*) AS n_lines FROM lineitem GROUP BY l_orderkey HAVING n_lines BETWEEN 8 AND 12)
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
GROUP BY ALL
