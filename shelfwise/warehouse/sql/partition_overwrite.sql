WITH dated AS (
    SELECT user_id, ts::DATE AS day, arrived_at > ts + INTERVAL 10 MINUTE AS late,
           dense_rank() OVER (ORDER BY day) AS from_first, dense_rank() OVER (ORDER BY day DESC) AS from_last
    FROM page_views
    WHERE ts IS NOT NULL
)
SELECT day, count(*) AS n_rows, count(*) FILTER (late) AS late_rows, count(DISTINCT user_id) AS users
FROM dated
WHERE from_first > 1 AND (NOT late OR from_last <= 2)
GROUP BY day
