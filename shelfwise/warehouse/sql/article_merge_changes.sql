WITH signed AS (
    SELECT doc_id, text, category, featured, 1 AS sign FROM {{article_merge}}
    UNION ALL
    SELECT doc_id, text, category, featured, -1 FROM articles
)
SELECT doc_id, text, category, featured, sum(sign)::BIGINT AS copies
FROM signed
GROUP BY doc_id, text, category, featured
HAVING sum(sign) <> 0
