WITH pairs AS (
    SELECT doc_id, query_id FROM {{search_relevance_load}} WHERE verdict = 'ok'
), judged AS (
    SELECT query_id, count(*) AS relevant FROM pairs GROUP BY query_id
), hit AS (
    SELECT query_id, rank, row_number() OVER (PARTITION BY query_id ORDER BY rank) AS hit_no
    FROM {{search_bm25_top10}} JOIN pairs USING (query_id, doc_id)
)
SELECT query_id, relevant, count(rank) AS hits, hits / 10 AS precision_at_10, hits / relevant AS recall_at_10,
       coalesce(1 / min(rank), 0) AS reciprocal_rank,
       coalesce(sum(hit_no / rank), 0) / least(relevant, 10) AS average_precision,
       coalesce(sum(1 / log2(rank + 1)), 0)
           / (SELECT sum(1 / log2(place + 1)) FROM range(1, 11) places(place) WHERE place <= relevant) AS ndcg_at_10
FROM judged LEFT JOIN hit USING (query_id)
GROUP BY query_id, relevant
