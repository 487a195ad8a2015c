WITH yearly AS (
    SELECT o_custkey, year(o_orderdate)::INT AS first_year,
           sum(l_extendedprice * (1 - l_discount)) FILTER (l_returnflag = 'A') AS store,
           sum(l_extendedprice * (1 - l_discount)) FILTER (l_returnflag = 'N') AS web
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    GROUP BY ALL
)
SELECT this.o_custkey, this.first_year, later.store / nullif(this.store, 0) AS store_growth,
       later.web / nullif(this.web, 0) AS web_growth
FROM yearly this JOIN yearly later ON later.o_custkey = this.o_custkey AND later.first_year = this.first_year + 1
WHERE this.store > 0 AND this.web > 0 AND round(web_growth, 9) > round(store_growth, 9)
