SELECT (SELECT count(*) FROM page_views) AS rows_read,
    (SELECT count(*) FROM page_views WHERE ts IS NULL) AS rows_rejected,
    count(*) AS rows_written,
    count(*) FILTER (user_id IS NULL) AS anonymous_rows,
    count(*) FILTER (dwell < 0 OR NOT isfinite(dwell)) AS bad_dwell_rows,
    sum(dwell) FILTER (dwell >= 0 AND isfinite(dwell)) AS dwell_total,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM page_views WHERE ts IS NOT NULL
