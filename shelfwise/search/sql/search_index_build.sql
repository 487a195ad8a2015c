SELECT term, doc_id, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS doc_length
FROM {{search_term_positions}}
WHERE indexed
GROUP BY term, doc_id
