WITH seen AS (SELECT DISTINCT arrived_at::DATE AS day, user_id FROM page_views WHERE user_id IS NOT NULL)
SELECT day, count(*) AS readers,
       (SELECT count(DISTINCT user_id) FROM seen WHERE day BETWEEN today.day - 6 AND today.day) AS readers_last_7_days
FROM seen today
GROUP BY day
