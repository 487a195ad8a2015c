SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*) AS occurrences
FROM (
    SELECT word, time_bucket(INTERVAL 5 SECOND, ts) - to_seconds(unnest([0, 5])) AS window_start
    FROM {{review_words}}
)
WHERE window_start IS NOT NULL
GROUP BY ALL
