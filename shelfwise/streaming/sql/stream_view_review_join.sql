SELECT review_id, msg_id, r.user_id, r.doc_id, (epoch_us(r.ts) - epoch_us(v.ts)) // 1000 AS lag_ms
FROM (FROM reviews WHERE abs(epoch_us(ts) - epoch_us(arrived_at)) <= 3600e6) r
LEFT JOIN (FROM page_views WHERE abs(epoch_us(ts) - epoch_us(arrived_at)) <= 3600e6) v
    ON v.user_id = r.user_id AND v.doc_id = r.doc_id AND r.ts BETWEEN v.ts AND v.ts + INTERVAL 10 MINUTE
