WITH vocabulary AS (
    SELECT *, row_number() OVER (ORDER BY total_freq DESC, term) - 1 AS term_index
    FROM {{search_term_statistics}}
    WHERE doc_freq >= 2
)
SELECT doc_id, term, term_index, tf, tf * ln((n_articles + 1) / (doc_freq + 1)) AS weight
FROM {{search_index_build}} JOIN vocabulary USING (term)
