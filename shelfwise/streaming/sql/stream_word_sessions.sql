WITH moments AS (
    SELECT word, ts, count(*) AS n,
           coalesce(ts > lag(ts) OVER (PARTITION BY word ORDER BY ts) + INTERVAL 10 SECOND, true) AS starts
    FROM {{review_words}}
    WHERE ts IS NOT NULL
    GROUP BY word, ts
)
SELECT word, min(ts) AS session_start, max(ts) + INTERVAL 10 SECOND AS session_end,
       (epoch_us(session_end) - epoch_us(session_start)) // 1000 AS duration_ms, sum(n)::BIGINT AS n_events
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY word ORDER BY ts) AS session_no FROM moments)
GROUP BY word, session_no
