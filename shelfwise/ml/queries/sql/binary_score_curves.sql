WITH counted AS (
    SELECT DISTINCT features[4] AS threshold, count(*) FILTER (label = 1) OVER falling AS tp,
           count(*) FILTER (label = 0) OVER falling AS fp
    FROM labeled_points
    WHERE isfinite(features[4]) AND label IN (0, 1)
    WINDOW falling AS (ORDER BY features[4] DESC)
), rates AS (
    SELECT *, tp / (tp + fp) AS "precision", coalesce(tp / nullif(max(tp) OVER (), 0), 0) AS recall,
           coalesce(fp / nullif(max(fp) OVER (), 0), 0) AS fp_rate
    FROM counted
), strips AS (
    SELECT (fp_rate - lag(fp_rate, 1, 0) OVER along) * (recall + lag(recall, 1, 0) OVER along) / 2 AS area
    FROM (SELECT fp_rate, recall FROM rates UNION ALL SELECT 1, 1)
    WINDOW along AS (ORDER BY fp_rate, recall)
)
SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
       (SELECT sum(area) FROM strips) AS roc_area
FROM rates
