WITH query_terms AS (
    SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(text), '[a-z0-9à-ÿ]+')) AS term
    FROM search_queries
), scores AS (
    SELECT query_id, doc_id, sum(idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_length / avg_length))) AS score
    FROM query_terms
    JOIN {{search_index_build}} USING (term)
    JOIN {{search_term_statistics}} USING (term)
    GROUP BY query_id, doc_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores
QUALIFY rank <= 10
