WITH centred AS (
    SELECT feature, class_label, x, avg(x) OVER (PARTITION BY feature, class_label) AS class_mean,
           avg(x) OVER (PARTITION BY feature) AS mean
    FROM {{feature_values}}
    WHERE class_label IS NOT NULL
)
SELECT feature, var_samp(x) AS variance, count(DISTINCT x) AS distinct_values, distinct_values <= 10 AS categorical,
       sum((class_mean - mean) ** 2) / nullif(count(DISTINCT class_label) - 1, 0)
           / nullif(sum((x - class_mean) ** 2) / nullif(count(*) - count(DISTINCT class_label), 0), 0) AS f_value,
       coalesce(variance > 8, false) AS high_variance,
       f_value IS NOT NULL AND row_number() OVER (ORDER BY f_value DESC NULLS LAST, feature) = 1 AS best
FROM centred
GROUP BY feature
