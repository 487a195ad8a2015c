WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, msg_id) + INTERVAL 10 MINUTE, true)
                  AS starts
    FROM page_views
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts, msg_id) AS session_no FROM marked
)
SELECT user_id, session_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS views,
       first(url ORDER BY ts, msg_id) AS entry_url, last(url ORDER BY ts, msg_id) AS exit_url
FROM numbered
GROUP BY user_id, session_no
