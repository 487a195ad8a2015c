SELECT CASE WHEN l_discount BETWEEN 0.01 AND 0.03 AND l_quantity < 25 THEN 1
            WHEN l_discount BETWEEN 0.04 AND 0.06 AND l_quantity BETWEEN 26 AND 35 THEN 2
            WHEN l_discount BETWEEN 0.05 AND 0.07 AND l_quantity BETWEEN 36 AND 40 THEN 3
            WHEN l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24 THEN 4 END AS band,
       year(l_shipdate)::INT AS ship_year, count(*) AS n_lines, sum(l_extendedprice * l_discount) AS revenue,
       avg(l_extendedprice) AS mean_price, count(DISTINCT l_extendedprice) AS distinct_prices
FROM lineitem
WHERE band IS NOT NULL
GROUP BY ALL
