SELECT date_trunc('minute', arrived_at) AS minute_start, count(*) FILTER (from_log) AS log_lines,
       count(*) FILTER (NOT from_log) AS review_lines, count(*) AS matches
FROM (SELECT arrived_at, line, true AS from_log FROM access_log UNION ALL SELECT arrived_at, text, false FROM reviews)
WHERE contains(line, 'the')
GROUP BY minute_start
