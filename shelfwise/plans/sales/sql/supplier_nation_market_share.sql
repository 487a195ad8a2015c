SELECT order_year, supplier_nation, sum(line_revenue) AS revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY order_year), 0) AS market_share
FROM {{traded_lines}} JOIN part ON p_partkey = l_partkey
WHERE p_type = 'ECONOMY' AND customer_region = 'AMERICA' AND order_year IN (1995, 1996)
GROUP BY order_year, supplier_nation
