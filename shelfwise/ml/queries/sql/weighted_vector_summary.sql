WITH weighted AS (
    SELECT feature, x, weight AS w,
           sum(w * x) OVER (PARTITION BY feature) / sum(w) OVER (PARTITION BY feature) AS center
    FROM {{feature_values}}
    WHERE isfinite(weight) AND weight > 0
)
SELECT feature, count(*) AS n, any_value(center) AS weighted_mean,
       if(n = 1, 0, sum(w * (x - center) ** 2) / (sum(w) - sum(w * w) / sum(w))) AS weighted_variance,
       avg(x) AS mean, count(*) FILTER (x <> 0) AS nonzeros, min(x) AS min_value, max(x) AS max_value,
       sum(abs(x)) AS norm_l1, sqrt(sum(x * x)) AS norm_l2
FROM weighted
GROUP BY feature
