WITH predicted AS (
    SELECT rating, avg(rating) OVER (PARTITION BY doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                                     EXCLUDE CURRENT ROW) AS prediction
    FROM reviews
    WHERE doc_id IS NOT NULL AND rating BETWEEN 1 AND 5
    QUALIFY prediction IS NOT NULL
)
SELECT count(*) AS n, avg((prediction - rating) ** 2) AS mse, sqrt(mse) AS rmse, avg(abs(prediction - rating)) AS mae,
       1 - mse / nullif(var_pop(rating), 0) AS r2,
       avg((prediction - (SELECT avg(rating) FROM predicted)) ** 2) AS explained_variance
FROM predicted
