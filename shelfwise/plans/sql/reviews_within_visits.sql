SELECT review_id, user_id, session_no, entry_url, (epoch_us(ts) - epoch_us(first_ts)) // 1000 AS into_visit_ms
FROM reviews JOIN {{visit_sessions}} USING (user_id)
WHERE ts BETWEEN first_ts AND last_ts + INTERVAL 10 MINUTE
