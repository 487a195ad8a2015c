WITH frames AS (
    SELECT msg_id, user_id,
           list(dwell) OVER (PARTITION BY user_id ORDER BY ts, msg_id ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS frame
    FROM page_views
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(dwell) AND dwell >= 0
)
SELECT msg_id, user_id, len(frame)::INT AS frame_rows,
       list_avg(list_sort(frame)[frame_rows // 5 + 1 : frame_rows - frame_rows // 5]) AS trimmed_mean
FROM frames
