WITH costs AS (
    SELECT l_partkey, l_suppkey, min(l_extendedprice / l_quantity) AS unit_cost
    FROM lineitem
    WHERE l_quantity > 0
    GROUP BY ALL
)
SELECT order_year, supplier_nation, p_brand, sum(line_revenue) AS revenue,
       sum(line_revenue - unit_cost * l_quantity) AS profit
FROM {{traded_lines}} JOIN part ON p_partkey = l_partkey LEFT JOIN costs USING (l_partkey, l_suppkey)
WHERE supplier_region = 'AMERICA' AND customer_region = 'AMERICA' AND order_year IN (1997, 1998)
GROUP BY ALL
