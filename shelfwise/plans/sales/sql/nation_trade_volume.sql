SELECT supplier_nation, customer_nation, order_year, supplier_nation = customer_nation AS domestic,
       sum(line_revenue) AS revenue
FROM {{traded_lines}}
WHERE supplier_region = 'ASIA' AND customer_region = 'ASIA' AND order_year BETWEEN 1992 AND 1997
GROUP BY ALL
