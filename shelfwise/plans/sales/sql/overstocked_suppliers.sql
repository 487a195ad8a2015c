WITH excess AS (
    SELECT l_suppkey
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE p_name LIKE 'red%'
    GROUP BY l_partkey, l_suppkey
    HAVING coalesce(sum(l_quantity) FILTER (l_linestatus = 'O'), 0)
           > 0.5 * sum(l_quantity) FILTER (year(l_shipdate) = 1996)
)
SELECT s_suppkey, s_name, n_name, count(*) AS excess_parts
FROM excess JOIN supplier ON s_suppkey = l_suppkey JOIN nation ON n_nationkey = s_nationkey
GROUP BY ALL
