SELECT ['segment', 'class', 'all'][grouping(segment, class_label)] AS level, segment, class_label, count(*) AS n,
       exp(sum(weight * ln(duration)) / sum(weight)) AS geometric_mean
FROM labeled_points
WHERE isfinite(duration) AND duration > 0 AND isfinite(weight) AND weight > 0
GROUP BY GROUPING SETS ((segment), (class_label), ())
