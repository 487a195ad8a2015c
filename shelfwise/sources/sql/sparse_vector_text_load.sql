SELECT label, feature, count(*) AS points, count(*) FILTER (x <> 0) AS nonzeros, sum(abs(x)) AS abs_total
FROM {{feature_values}}
WHERE label IS NOT NULL
GROUP BY ALL
