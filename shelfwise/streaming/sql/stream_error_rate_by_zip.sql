SELECT window_start, zip_code, count(*) AS views, count(*) FILTER (status <> 200) AS errors,
       errors / views AS error_rate, errors * 20 > views AS alert
FROM (
    SELECT *, time_bucket(INTERVAL 2 SECOND, arrived_at) - to_seconds(unnest(range(0, 30, 2))) AS window_start
    FROM page_views
)
WHERE zip_code IS NOT NULL AND status IS NOT NULL
GROUP BY window_start, zip_code
