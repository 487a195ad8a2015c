SELECT country, category, count(*) AS n_reviews, count(DISTINCT user_id) AS n_readers, avg(rating) AS mean_rating
FROM reviews JOIN readers USING (user_id) JOIN articles USING (doc_id)
WHERE rating BETWEEN 1 AND 5
GROUP BY ALL
