SELECT 'by_article' AS target, doc_id AS group_key, count(*) AS n_rows FROM page_views WHERE status = 200 GROUP BY 2
UNION ALL
SELECT 'errors_by_status', status, count(*) FROM page_views WHERE status >= 400 GROUP BY 2
UNION ALL
SELECT 'by_zip', zip_code, count(*) FROM page_views GROUP BY 2
