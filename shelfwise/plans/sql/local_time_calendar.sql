WITH zoned AS (
    SELECT review_id, ts, arrived_at,
           if(home.time_zone IN (SELECT name FROM pg_timezone_names()), home.time_zone, 'UTC') AS zone
    FROM reviews LEFT JOIN readers USING (user_id)
    WHERE ts IS NOT NULL
)
SELECT review_id, zone, timezone(zone, timezone('UTC', ts)) AS local_ts,
       date_diff('minute', ts, local_ts)::INT AS offset_minutes, isodow(local_ts)::INT AS iso_weekday,
       week(local_ts)::INT AS iso_week, quarter(local_ts)::INT AS quarter, last_day(local_ts) AS month_end,
       (local_ts + INTERVAL 1 MONTH)::DATE AS next_month, local_ts::DATE + (8 - iso_weekday) AS next_monday,
       strftime(local_ts, '%Y-%m-%d %H:%M') AS label, (epoch_us(arrived_at) - epoch_us(ts)) // 1000 AS delay_ms
FROM zoned
