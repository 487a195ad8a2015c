WITH words AS {{review_words}}
SELECT word, count(*) AS occurrences, (SELECT count(*) FROM words WHERE word IN ('a', 'b', 'c')) AS dropped_words
FROM words
WHERE word NOT IN ('a', 'b', 'c')
GROUP BY word
