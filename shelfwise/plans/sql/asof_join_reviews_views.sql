WITH candidates AS (
    SELECT review_id, msg_id, epoch_us(v.ts) - epoch_us(r.ts) AS gap
    FROM reviews r
    LEFT JOIN page_views v
        ON v.user_id = r.user_id AND v.ts BETWEEN r.ts - INTERVAL 10 MINUTE AND r.ts + INTERVAL 10 MINUTE
)
SELECT review_id,
       first(msg_id ORDER BY gap DESC, msg_id DESC) FILTER (gap <= 0) AS backward_id,
       first(msg_id ORDER BY gap DESC, msg_id DESC) FILTER (gap < 0) AS strict_backward_id,
       first(msg_id ORDER BY gap, msg_id) FILTER (gap >= 0) AS forward_id,
       first(msg_id ORDER BY abs(gap), gap, if(gap <= 0, -msg_id, msg_id)) AS nearest_id
FROM candidates
GROUP BY review_id
