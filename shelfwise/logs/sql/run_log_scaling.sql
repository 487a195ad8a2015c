SELECT operation, cores, memory, count(*) AS runs, avg(seconds) AS mean_seconds, min(seconds) AS min_seconds,
       max(seconds) AS max_seconds,
       first(avg(seconds)) OVER (PARTITION BY operation, memory ORDER BY cores) / nullif(avg(seconds), 0) AS speedup
FROM {{run_log_combine}}
GROUP BY operation, cores, memory
