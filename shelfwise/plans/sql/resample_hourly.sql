WITH hourly AS (
    SELECT zip_code, date_trunc('hour', ts) AS hour_start, count(*) AS views,
           avg(dwell) FILTER (isfinite(dwell) AND dwell >= 0) AS mean_dwell
    FROM page_views
    WHERE zip_code IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), every_hour AS (
    SELECT zip_code, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly
    GROUP BY zip_code
)
SELECT zip_code, hour_start, coalesce(views, 0) AS views, mean_dwell,
       last_value(mean_dwell IGNORE NULLS) OVER (PARTITION BY zip_code ORDER BY hour_start) AS filled_dwell
FROM every_hour LEFT JOIN hourly USING (zip_code, hour_start)
