SELECT bigram, count(*) AS occurrences, count(DISTINCT doc_id) AS articles
FROM (
    SELECT doc_id, term || ' ' || lead(term) OVER (PARTITION BY doc_id ORDER BY position) AS bigram
    FROM {{search_term_positions}}
)
WHERE bigram IS NOT NULL
GROUP BY bigram
