WITH fed AS (
    SELECT 'page_views' AS feed, ts, least(greatest(arrived_at::DATE - DATE '2024-03-07', 1), 4) AS batch FROM page_views
    UNION ALL
    SELECT 'reviews', ts, if(arrived_at < TIMESTAMP '2024-03-09', 1, 5) FROM reviews
), feed_marks AS (
    SELECT next, coalesce(
        (SELECT max(ts) - INTERVAL 10 MINUTE FROM fed WHERE feed = name AND batch < next), TIMESTAMP '-infinity'
    ) AS mark
    FROM range(1, 6) batches(next), (VALUES ('page_views'), ('reviews')) feeds(name)
), marks AS (
    SELECT next AS batch, unnest(['min', 'max']) AS policy, unnest([min(mark), max(mark)]) AS mark
    FROM feed_marks GROUP BY next
)
SELECT policy, feed, window_start, count(*) AS n_rows,
       count(*) FILTER (window_start + INTERVAL 1 HOUR > mark) AS counted, n_rows - counted AS dropped
FROM (SELECT *, date_trunc('hour', ts) AS window_start FROM fed WHERE ts IS NOT NULL) JOIN marks USING (batch)
GROUP BY policy, feed, window_start
