SELECT user_id, doc_id, count(*) FILTER (viewed) AS n_views, count(*) FILTER (NOT viewed) AS n_reviews,
       CASE WHEN n_reviews = 0 THEN 'views_only' WHEN n_views = 0 THEN 'reviews_only' ELSE 'both' END AS side,
       min(ts) FILTER (viewed) AS first_view, min(ts) FILTER (NOT viewed) AS first_review
FROM (
    SELECT user_id, doc_id, ts, true AS viewed FROM page_views
    UNION ALL
    SELECT user_id, doc_id, ts, false FROM reviews
)
GROUP BY user_id, doc_id
