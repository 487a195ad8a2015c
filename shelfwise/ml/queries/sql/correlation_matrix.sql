WITH ranked AS (
    SELECT point_id, feature, x, (rank() OVER ascending + count(*) OVER ascending) / 2 AS r
    FROM {{feature_values}}
    WINDOW ascending AS (PARTITION BY feature ORDER BY x)
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           covar_pop(a.x, b.x) / nullif(stddev_pop(a.x) * stddev_pop(b.x), 0) AS pearson,
           covar_pop(a.r, b.r) / nullif(stddev_pop(a.r) * stddev_pop(b.r), 0) AS spearman,
           sum(a.x * b.x) / nullif(sqrt(sum(a.x * a.x) * sum(b.x * b.x)), 0) AS cosine
    FROM ranked a JOIN ranked b USING (point_id)
    GROUP BY ALL
)
SELECT *
FROM (SELECT a::INT AS feature_a, unnest(range(a + 1, 11))::INT AS feature_b FROM range(1, 10) firsts(a))
LEFT JOIN measured USING (feature_a, feature_b)
