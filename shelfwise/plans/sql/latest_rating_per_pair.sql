SELECT user_id, doc_id, review_id, ts, rating, count(*) OVER (PARTITION BY user_id, doc_id) AS versions
FROM reviews
WHERE user_id IS NOT NULL AND doc_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, doc_id ORDER BY ts DESC NULLS LAST, review_id DESC) = 1
