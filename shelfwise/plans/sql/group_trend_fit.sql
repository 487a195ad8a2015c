WITH timed AS (
    SELECT *, (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY user_id))) / 86400e6 AS t
    FROM reviews
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 1 AND 5
), lines AS (
    SELECT user_id, count(*) AS n, if(max(t) = 0, 0, regr_slope(rating, t)) AS exact_slope, avg(t) AS mean_t,
           avg(rating) AS mean_rating
    FROM timed
    GROUP BY user_id
)
SELECT review_id, user_id, n, round(exact_slope, 8) AS slope, mean_rating + exact_slope * (t - mean_t) AS fitted
FROM timed JOIN lines USING (user_id)
