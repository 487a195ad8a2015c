SELECT zip_code, count(*) FILTER (hour(ts) IN (8, 9)) AS morning, count(*) FILTER (hour(ts) IN (19, 20)) AS evening,
       morning / nullif(evening, 0) AS ratio
FROM page_views
GROUP BY zip_code
