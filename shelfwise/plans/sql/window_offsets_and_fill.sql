SELECT msg_id, user_id, lag(doc_id) OVER history AS previous_doc, lead(doc_id) OVER history AS next_doc,
       (epoch_us(ts) - epoch_us(lag(ts) OVER history)) // 1000 AS gap_ms,
       last_value(doc_id IGNORE NULLS) OVER history AS filled_forward,
       first_value(doc_id IGNORE NULLS)
           OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS filled_backward,
       nth_value(doc_id, 2 IGNORE NULLS)
           OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS second_doc
FROM page_views
WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY ts, msg_id)
