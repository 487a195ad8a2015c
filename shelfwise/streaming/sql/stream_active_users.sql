SELECT window_start, count(DISTINCT seen.user_id) AS active_users, count(DISTINCT readers.user_id) AS known_users
FROM (
    SELECT *, time_bucket(INTERVAL 2 SECOND, arrived_at) - to_seconds(unnest(range(0, 15, 2))) AS window_start
    FROM page_views
) seen
LEFT JOIN readers ON readers.user_id = seen.user_id
WHERE seen.user_id IS NOT NULL AND arrived_at < window_start + INTERVAL 15 SECOND
GROUP BY window_start
