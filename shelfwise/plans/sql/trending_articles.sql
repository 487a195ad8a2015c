WITH articles_by_window AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, ts) - back * INTERVAL 15 MINUTE AS window_start, doc_id,
        count(DISTINCT user_id) AS n_readers, count(*) AS views
    FROM page_views, range(4) steps(back) WHERE ts IS NOT NULL AND doc_id IS NOT NULL GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY n_readers DESC, doc_id)::INT AS rank, doc_id, n_readers, views
FROM articles_by_window QUALIFY rank <= 10
