SELECT o_orderpriority, count(DISTINCT o_orderkey) AS n_orders,
       count(DISTINCT o_orderkey) FILTER (delay > 60) AS late_orders,
       count(*) FILTER (delay <= 30) AS up_to_30,
       count(*) FILTER (delay BETWEEN 31 AND 60) AS from_31_to_60,
       count(*) FILTER (delay BETWEEN 61 AND 90) AS from_61_to_90,
       count(*) FILTER (delay BETWEEN 91 AND 120) AS from_91_to_120,
       count(*) FILTER (delay > 120) AS over_120
FROM (
    SELECT o_orderpriority, o_orderkey, l_shipdate::DATE - o_orderdate::DATE AS delay
    FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
)
GROUP BY o_orderpriority
