WITH sold AS (
    SELECT *, MAP {'A': 'store', 'N': 'web', 'R': 'catalog'}[l_returnflag] AS channel
    FROM lineitem
    WHERE l_returnflag IN ('A', 'N', 'R') AND year(l_shipdate) BETWEEN 1999 AND 2001 AND l_extendedprice IS NOT NULL
), kept AS (
    SELECT channel, p_type, p_brand, sum(l_extendedprice) AS sales, count(*) AS n
    FROM sold JOIN part ON p_partkey = l_partkey
    WHERE date_trunc('month', l_shipdate) = DATE '2001-11-01'
      AND l_partkey IN (SELECT l_partkey FROM sold GROUP BY l_partkey HAVING count(DISTINCT channel) = 3)
    GROUP BY ALL
    HAVING sales > (SELECT avg(l_extendedprice) FROM sold)
)
SELECT bit_count(grouping(channel, p_type, p_brand))::INT AS level, channel, p_type, p_brand,
       sum(sales) AS total_sales, sum(n)::BIGINT AS n_lines
FROM kept
GROUP BY ROLLUP (channel, p_type, p_brand)
HAVING count(*) > 0
