SELECT grouping(day, zip_code, status)::INT AS grouping_id, day, zip_code, status, count(*) AS views,
       count(*) FILTER (in_test) AS test_views, count(DISTINCT user_id) AS users
FROM (SELECT *, ts::DATE AS day FROM page_views)
GROUP BY CUBE (day, zip_code, status)
HAVING count(*) > 0
