WITH settings AS (
    SELECT (row_number() OVER (ORDER BY k1, b))::INT AS setting, k1::DOUBLE AS k1, b::DOUBLE AS b
    FROM (VALUES (0.6), (1.2), (2.0)) saturations(k1), (VALUES (0.25), (0.5), (0.75)) shares(b)
), query_terms AS (
    SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(text), '[a-z0-9à-ÿ]+')) AS term
    FROM search_queries
), scores AS (
    SELECT setting, query_id, doc_id,
           sum(idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * doc_length / avg_length))) AS score
    FROM query_terms JOIN {{search_index_build}} USING (term) JOIN {{search_term_statistics}} USING (term), settings
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY setting, query_id ORDER BY round(score, 6) DESC, doc_id) AS rank
    FROM scores QUALIFY rank <= 10
), gains AS (
    SELECT setting, query_id, count(*) AS relevant, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM (SELECT setting, doc_id, query_id FROM {{search_relevance_load}}, settings WHERE verdict = 'ok')
    LEFT JOIN ranked USING (setting, query_id, doc_id)
    GROUP BY ALL
), qualities AS (
    SELECT setting, query_id % 2 = 0 AS tunes,
           gain / (SELECT sum(1 / log2(place + 1)) FROM range(1, 11) places(place) WHERE place <= relevant) AS ndcg
    FROM gains
), means AS (
    SELECT setting, k1, b, avg(ndcg) FILTER (tunes) AS tuning_ndcg, avg(ndcg) FILTER (NOT tunes) AS held_out_ndcg
    FROM settings LEFT JOIN qualities USING (setting)
    GROUP BY ALL
)
SELECT *, tuning_ndcg IS NOT NULL AND row_number() OVER (ORDER BY round(tuning_ndcg, 9) DESC, setting) = 1 AS chosen
FROM means
