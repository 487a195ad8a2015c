WITH offers AS (
    SELECT CASE grouping(l_suppkey, l_returnflag) WHEN 1 THEN 'supplier' WHEN 2 THEN 'flag' ELSE 'all' END AS level,
           l_suppkey, l_returnflag, l_quantity AS quantity, l_extendedprice AS price, count(*) AS n_lines
    FROM lineitem
    WHERE isfinite(l_quantity) AND isfinite(l_extendedprice)
    GROUP BY l_quantity, l_extendedprice, GROUPING SETS ((l_suppkey), (l_returnflag), ())
), unbeaten AS (
    FROM offers
    QUALIFY price < coalesce(min(price) OVER (
        PARTITION BY level, l_suppkey, l_returnflag ORDER BY quantity DESC, price
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 'infinity')
)
SELECT level, l_suppkey, l_returnflag,
       (row_number() OVER (PARTITION BY level, l_suppkey, l_returnflag ORDER BY quantity))::INT AS position,
       quantity, price, n_lines
FROM unbeaten
