WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line, l_partkey, o_custkey, o_orderdate::DATE AS day, l_returnflag AS flag,
        l_extendedprice AS price
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
), paired AS (
    SELECT unnest([r.line, p.line]) AS line FROM lines r JOIN lines p USING (l_partkey, o_custkey)
    WHERE r.flag = 'R' AND p.flag IN ('A', 'N') AND p.day > r.day AND p.day <= last_day(r.day + INTERVAL 6 MONTH)
)
SELECT l_partkey, count(DISTINCT o_custkey) AS customers,
    count(*) FILTER (flag = 'R') AS returned_lines, count(*) FILTER (flag <> 'R') AS rebought_lines,
    sum(price) FILTER (flag = 'R') AS returned_value, sum(price) FILTER (flag <> 'R') AS rebought_value
FROM lines SEMI JOIN paired USING (line) GROUP BY ALL
