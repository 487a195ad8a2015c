SELECT DISTINCT l_partkey, l_shipdate::DATE AS day,
       sum(l_extendedprice) FILTER (l_returnflag = 'N') OVER so_far AS web_total,
       sum(l_extendedprice) FILTER (l_returnflag = 'A') OVER so_far AS store_total
FROM lineitem
WHERE l_returnflag IN ('A', 'N') AND year(l_shipdate) = 2000 AND l_partkey IS NOT NULL
  AND l_extendedprice IS NOT NULL
WINDOW so_far AS (PARTITION BY l_partkey ORDER BY l_shipdate::DATE)
QUALIFY round(web_total, 2) > round(store_total, 2)
