WITH counted AS (
    SELECT term, count(*) AS doc_freq, sum(tf)::BIGINT AS total_freq, (SELECT count(*) FROM articles) AS n
    FROM {{search_index_build}}
    GROUP BY term
)
SELECT term, doc_freq, total_freq, ln(1 + (n - doc_freq + 0.5::DOUBLE) / (doc_freq + 0.5::DOUBLE)) AS idf,
       n AS n_articles, sum(total_freq) OVER () / n AS avg_length
FROM counted
