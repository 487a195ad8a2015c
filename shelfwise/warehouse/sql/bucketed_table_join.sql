SELECT user_id, country, count(review_id) AS n_reviews, avg(rating) AS mean_rating
FROM readers LEFT JOIN reviews USING (user_id)
GROUP BY user_id, country
