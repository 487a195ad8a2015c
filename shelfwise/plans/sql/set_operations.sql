WITH viewed AS (SELECT user_id, doc_id FROM page_views), reviewed AS (SELECT user_id, doc_id FROM reviews)
SELECT operation, user_id, count(*) AS n_rows
FROM (
    SELECT 'union_all' AS operation, * FROM (FROM viewed UNION ALL FROM reviewed)
    UNION ALL SELECT 'union', * FROM (FROM viewed UNION FROM reviewed)
    UNION ALL SELECT 'intersect_all', * FROM (FROM viewed INTERSECT ALL FROM reviewed)
    UNION ALL SELECT 'intersect', * FROM (FROM viewed INTERSECT FROM reviewed)
    UNION ALL SELECT 'except_all', * FROM (FROM viewed EXCEPT ALL FROM reviewed)
    UNION ALL SELECT 'except', * FROM (FROM viewed EXCEPT FROM reviewed)
)
GROUP BY operation, user_id
