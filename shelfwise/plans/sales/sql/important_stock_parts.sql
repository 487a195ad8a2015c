SELECT n_name, l_partkey, sum(cost * stock) AS stock_value
FROM {{supplier_offers}} JOIN supplier ON s_suppkey = l_suppkey JOIN nation ON n_nationkey = s_nationkey
GROUP BY n_name, l_partkey
QUALIFY stock_value > 0.0001 * sum(stock_value) OVER (PARTITION BY n_name)
