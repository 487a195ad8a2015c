SELECT msg_id, view_id, ts, user_id, doc_id,
    CASE WHEN ts >= '2024-03-09 12:00' AND ts < '2024-03-10 12:00' THEN 2 ELSE 1 END AS load_no
FROM page_views
QUALIFY load_no = 1 OR msg_id = min(msg_id) OVER (PARTITION BY view_id, load_no)
