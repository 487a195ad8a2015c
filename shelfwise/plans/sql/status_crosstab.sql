SELECT hour(ts)::INT AS hour_of_day,
       count(*) FILTER (status = 200) AS s200, count(*) FILTER (status = 301) AS s301,
       count(*) FILTER (status = 403) AS s403, count(*) FILTER (status = 404) AS s404,
       count(*) FILTER (status = 500) AS s500, count(*) FILTER (status = 503) AS s503,
       count(*) - s200 - s301 - s403 - s404 - s500 - s503 AS other
FROM page_views
GROUP BY hour_of_day
