SELECT word, count(*) AS running_count
FROM (SELECT word FROM {{review_words}} UNION ALL VALUES ('hello'), ('world'))
GROUP BY word
