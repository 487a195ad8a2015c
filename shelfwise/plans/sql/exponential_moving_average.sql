-- A view 200 steps back weighs less than 1e-30.
WITH framed AS (
    SELECT msg_id, user_id,
           list_reverse(list(dwell) OVER (PARTITION BY user_id ORDER BY ts, msg_id ROWS 200 PRECEDING)) AS recent
    FROM page_views
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(dwell) AND dwell >= 0
), weighted AS (
    SELECT *, [pow(0.7, back) FOR back IN range(len(recent))] AS weights FROM framed
)
SELECT msg_id, user_id, list_dot_product(recent, weights) / list_sum(weights) AS smoothed
FROM weighted
