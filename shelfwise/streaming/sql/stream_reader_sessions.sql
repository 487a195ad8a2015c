WITH marked AS (
    SELECT *, coalesce(arrived_at > lag(arrived_at) OVER (PARTITION BY user_id ORDER BY arrived_at)
                                    + INTERVAL 10 SECOND, true) AS starts
    FROM page_views
    WHERE user_id IS NOT NULL
)
SELECT user_id, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS n_events,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT doc_id) AS articles
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY arrived_at) AS session_no FROM marked)
GROUP BY user_id, session_no
