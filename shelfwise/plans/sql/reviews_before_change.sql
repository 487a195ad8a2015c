SELECT change_id, c.doc_id,
    count(review_id) OVER (PARTITION BY change_id ORDER BY ts DESC, review_id DESC)::INT AS rank, review_id, rating
FROM (SELECT DISTINCT change_id, doc_id, changed_at FROM article_changes) c
LEFT JOIN reviews r ON r.doc_id = c.doc_id AND r.ts < c.changed_at
QUALIFY rank <= 3
