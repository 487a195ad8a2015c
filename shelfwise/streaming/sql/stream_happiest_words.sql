WITH scored AS (
    SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) AS slot_start, word, count(*) AS occurrences,
           sum(sentiment)::BIGINT AS happiness
    FROM {{review_words}} JOIN lexicon USING (word)
    WHERE sentiment IS NOT NULL
    GROUP BY ALL
)
SELECT slot_start, (row_number() OVER (PARTITION BY slot_start ORDER BY happiness DESC, word))::INT AS rank,
       word, occurrences, happiness
FROM scored
QUALIFY rank <= 5
