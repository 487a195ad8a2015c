WITH measured AS (
    SELECT status, dwell, count(*) OVER (PARTITION BY status, dwell) AS copies,
           count(*) OVER (PARTITION BY status ORDER BY dwell) * 10 >= count(*) OVER (PARTITION BY status) * 9 AS high
    FROM page_views
    WHERE isfinite(dwell) AND dwell >= 0
)
SELECT status, count(*) AS n, quantile_cont(dwell, 0.5) AS median, quantile_cont(dwell, 0.9) AS p90,
       quantile_cont(dwell, 0.99) AS p99, min(dwell) FILTER (high) AS p90_discrete,
       first(dwell ORDER BY copies DESC, dwell) AS mode
FROM measured
GROUP BY status
