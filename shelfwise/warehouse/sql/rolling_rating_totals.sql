WITH retained AS (
    SELECT doc_id, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating
    FROM reviews
    WHERE arrived_at IS NULL OR arrived_at::DATE > (SELECT max(arrived_at::DATE) FROM reviews) - 3
)
SELECT doc_id, count(*) AS n_rows, count(rating) AS rating_count, sum(rating)::BIGINT AS rating_sum,
    avg(rating) AS mean_rating
FROM retained
GROUP BY doc_id
