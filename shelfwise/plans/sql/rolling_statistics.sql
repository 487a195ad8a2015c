WITH framed AS (
    SELECT msg_id, user_id, count(*) OVER history AS running_count, sum(dwell) OVER history AS running_sum,
           max(dwell) OVER history AS running_max,
           if(running_count >= 5, list(dwell) OVER (history ROWS 4 PRECEDING), NULL) AS recent
    FROM page_views
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(dwell) AND dwell >= 0
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, msg_id)
)
SELECT msg_id, user_id, list_avg(recent) AS rolling_mean, list_min(recent) AS rolling_min,
       list_max(recent) AS rolling_max, list_median(recent) AS rolling_median,
       list_stddev_samp(recent) AS rolling_std, running_count, running_sum, running_max
FROM framed
