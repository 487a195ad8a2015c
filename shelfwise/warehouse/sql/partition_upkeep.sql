WITH placed AS (SELECT review_id, arrived_at::DATE AS day, dense_rank() OVER (ORDER BY day) AS place FROM reviews)
SELECT if(place = 1, 'archive', 'live') AS tier, day, count(*) FILTER (place <> 2) AS n_rows,
    min(review_id) FILTER (place <> 2) AS first_review, max(review_id) FILTER (place <> 2) AS last_review
FROM placed GROUP BY tier, day
