SELECT in_store, in_web, in_catalog, count(*) AS customer_days
FROM (
    SELECT bool_or(l_returnflag = 'A') AS in_store, bool_or(l_returnflag = 'N') AS in_web,
           bool_or(l_returnflag = 'R') AS in_catalog
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE l_returnflag IN ('A', 'N', 'R') AND o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY o_custkey, o_orderdate::DATE
)
GROUP BY ALL
