WITH weeks AS (
    SELECT l_shipdate::DATE - weekday::INT AS week_start,
           [sum(l_extendedprice) FILTER (weekday = 0), sum(l_extendedprice) FILTER (weekday = 1),
            sum(l_extendedprice) FILTER (weekday = 2), sum(l_extendedprice) FILTER (weekday = 3),
            sum(l_extendedprice) FILTER (weekday = 4), sum(l_extendedprice) FILTER (weekday = 5),
            sum(l_extendedprice) FILTER (weekday = 6)] AS sales
    FROM (SELECT *, dayofweek(l_shipdate) AS weekday FROM lineitem)
    WHERE l_shipdate IS NOT NULL AND l_extendedprice IS NOT NULL
    GROUP BY week_start
), compared AS (
    SELECT this.week_start, [this.sales[day] / nullif(later.sales[day], 0) FOR day IN range(1, 8)] AS ratio
    FROM weeks this JOIN weeks later ON later.week_start = this.week_start + 371
)
SELECT week_start, ratio[1] AS sun, ratio[2] AS mon, ratio[3] AS tue, ratio[4] AS wed, ratio[5] AS thu,
       ratio[6] AS fri, ratio[7] AS sat
FROM compared
