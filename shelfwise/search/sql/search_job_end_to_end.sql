WITH postings AS {{search_index_build}}
SELECT (SELECT count(*) FROM articles) AS n_articles,
       (SELECT count(DISTINCT term) FROM postings) AS n_terms,
       (SELECT count(*) FROM postings) AS n_postings,
       count(*) AS judged_queries, avg(precision_at_10) AS precision_at_10, avg(recall_at_10) AS recall_at_10,
       avg(reciprocal_rank) AS mrr
FROM {{search_query_metrics}}
