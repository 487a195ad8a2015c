SELECT s_suppkey, s_name, sum(l_extendedprice * (1 - l_discount)) AS total_revenue
FROM lineitem JOIN supplier ON s_suppkey = l_suppkey
WHERE l_shipdate >= DATE '1996-01-01' AND l_shipdate < DATE '1996-04-01'
GROUP BY s_suppkey, s_name
QUALIFY round(total_revenue, 4) = max(round(total_revenue, 4)) OVER ()
