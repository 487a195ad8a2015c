SELECT doc_id, query_id, count(*) AS copies,
       CASE WHEN doc_id IS NULL OR query_id IS NULL THEN 'null_id'
            WHEN doc_id NOT IN (SELECT doc_id FROM articles) THEN 'unknown_article'
            WHEN query_id NOT IN (SELECT query_id FROM search_queries) THEN 'unknown_query'
            ELSE 'ok' END AS verdict
FROM qrels
GROUP BY doc_id, query_id
