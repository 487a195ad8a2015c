WITH totals AS (
    SELECT bit_count(grouping(p_type, p_brand, p_partkey))::INT AS level, p_type, p_brand, p_partkey,
           sum(coalesce(l_extendedprice, 0)) AS total_sales
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE year(l_shipdate) = 2000
    GROUP BY ROLLUP (p_type, p_brand, p_partkey)
    HAVING count(*) > 0
)
SELECT *, (rank() OVER (PARTITION BY level, if(level < 2, p_type, NULL), if(level < 1, p_brand, NULL)
                        ORDER BY round(total_sales, 2) DESC))::INT AS rank
FROM totals
QUALIFY rank <= 100
