SELECT change_id, c.doc_id, count(msg_id) AS views, count(DISTINCT user_id) AS users, min(ts) AS first_view
FROM (SELECT DISTINCT change_id, doc_id, changed_at FROM article_changes) c
LEFT JOIN page_views v ON v.doc_id = c.doc_id AND ts >= changed_at AND ts < changed_at + INTERVAL 1 HOUR
WHERE c.doc_id IS NOT NULL AND changed_at IS NOT NULL
GROUP BY change_id, c.doc_id
