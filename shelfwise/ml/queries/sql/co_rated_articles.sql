WITH ratings AS (
    SELECT user_id, doc_id, arg_max(rating, review_id) AS rating FROM reviews
    WHERE user_id IS NOT NULL AND doc_id IS NOT NULL AND reviews.rating BETWEEN 1 AND 5 GROUP BY ALL
), entries AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY doc_id)) AS length FROM ratings
), pairs AS (
    SELECT a.doc_id, b.doc_id AS neighbour_id, sum(a.rating * b.rating) / max(a.length * b.length) AS cosine,
        count(*) AS shared_readers
    FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.doc_id <> b.doc_id GROUP BY ALL
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(cosine, 9) DESC, neighbour_id)::INT AS rank,
    neighbour_id, cosine, shared_readers
FROM pairs WHERE round(cosine, 9) >= 0.1 QUALIFY rank <= 10
