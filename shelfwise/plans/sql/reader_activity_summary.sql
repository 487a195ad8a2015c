SELECT user_id, count(*) AS views,
       first(url ORDER BY ts, msg_id) FILTER (url IS NOT NULL) AS first_url,
       last(url ORDER BY ts, msg_id) FILTER (url IS NOT NULL) AS last_url,
       list_sort(list_distinct(list(status))) AS statuses,
       bool_and(status = 200) AS all_ok, bool_or(status >= 500) AS any_server_error,
       bit_or(1::BIGINT << hour(ts)) AS hour_mask
FROM page_views
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id
