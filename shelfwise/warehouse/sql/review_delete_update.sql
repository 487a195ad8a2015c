WITH marked AS (
    SELECT *, user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM readers) AS orphaned FROM reviews
)
SELECT review_id, if(orphaned, NULL, user_id) AS user_id, doc_id, rating, if(orphaned, NULL, text) AS text
FROM marked
WHERE rating IS NULL OR rating BETWEEN 1 AND 5
