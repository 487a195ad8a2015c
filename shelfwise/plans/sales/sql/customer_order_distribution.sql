SELECT order_count, count(*) AS customers
FROM (
    SELECT count(o_orderkey) AS order_count
    FROM customer LEFT JOIN orders ON o_custkey = c_custkey
    GROUP BY c_custkey
)
GROUP BY order_count
