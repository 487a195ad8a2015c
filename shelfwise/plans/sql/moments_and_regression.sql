WITH centred AS (
    SELECT segment, features[4] AS x, target AS y, y - avg(y) OVER (PARTITION BY segment) AS deviation
    FROM labeled_points
    WHERE isfinite(features[4]) AND isfinite(target)
)
SELECT segment, count(*) AS n, avg(y) AS mean_y, var_samp(y) AS var_y,
       avg(deviation ** 3) / nullif(var_pop(y), 0) ** 1.5 AS skewness_y,
       avg(deviation ** 4) / nullif(var_pop(y), 0) ** 2 - 3 AS kurtosis_y,
       covar_samp(x, y) AS covariance, covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS correlation,
       covar_pop(x, y) / nullif(var_pop(x), 0) AS slope, avg(y) - slope * avg(x) AS intercept
FROM centred
GROUP BY segment
