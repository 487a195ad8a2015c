WITH opened AS (
    SELECT msg_id, doc_id, ts, ts + to_milliseconds(round(dwell * 1000)::BIGINT) AS ends_at
    FROM page_views
    WHERE doc_id IS NOT NULL AND ts IS NOT NULL AND isfinite(dwell) AND dwell BETWEEN 0.001 AND 86400
)
SELECT a.msg_id, a.doc_id, a.ends_at, count(*) - 1 AS overlapping
FROM opened a JOIN opened b ON a.doc_id = b.doc_id AND a.ts < b.ends_at AND b.ts < a.ends_at
GROUP BY ALL
