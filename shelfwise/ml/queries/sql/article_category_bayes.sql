WITH postings AS {{search_index_build}}, marked AS (
    SELECT doc_id, category, category IS NOT NULL AND (doc_id % 10 + 10) % 10 < 6 AS trains FROM articles
), seen AS (
    SELECT category AS guess, term, sum(tf) AS occurrences
    FROM marked JOIN postings USING (doc_id)
    WHERE trains
    GROUP BY ALL
), guesses AS (
    SELECT category AS guess, ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS log_prior,
           (SELECT coalesce(sum(occurrences), 0) FROM seen WHERE seen.guess = category)
               + (SELECT count(DISTINCT term) FROM seen) AS total
    FROM marked
    WHERE trains
    GROUP BY category
), scores AS (
    SELECT doc_id, category, guess,
           log_prior + coalesce(sum(tf * ln((coalesce(occurrences, 0) + 1) / total)), 0) AS score
    FROM marked
    LEFT JOIN guesses ON true
    LEFT JOIN (FROM postings SEMI JOIN seen USING (term)) USING (doc_id)
    LEFT JOIN seen USING (guess, term)
    WHERE NOT trains
    GROUP BY doc_id, category, guess, log_prior
)
SELECT doc_id, category, guess AS prediction, score AS log_score
FROM scores
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, guess) = 1
