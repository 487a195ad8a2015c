SELECT msg_id, user_id, count(*) OVER last_hour AS views_last_hour,
       count(*) FILTER (status >= 400) OVER last_hour AS errors_last_hour
FROM page_views
WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW last_hour AS (PARTITION BY user_id ORDER BY ts RANGE INTERVAL 1 HOUR PRECEDING)
