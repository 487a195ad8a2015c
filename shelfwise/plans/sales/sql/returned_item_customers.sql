WITH returned AS (
    SELECT date_trunc('quarter', o_orderdate)::DATE AS quarter_start, c_custkey, c_name, n_name,
           sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    WHERE l_returnflag = 'R' AND o_orderdate IS NOT NULL
    GROUP BY ALL
)
SELECT quarter_start,
       (row_number() OVER (PARTITION BY quarter_start ORDER BY round(revenue, 4) DESC NULLS LAST, c_custkey))::INT
           AS rank,
       c_custkey, c_name, n_name, revenue
FROM returned
QUALIFY rank <= 20
