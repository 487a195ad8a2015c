SELECT window_start, url, count(*) AS views
FROM (
    SELECT url, time_bucket(INTERVAL 2 SECOND, arrived_at) - to_seconds(unnest(range(0, 10, 2))) AS window_start
    FROM page_views
)
WHERE url IS NOT NULL
GROUP BY ALL
