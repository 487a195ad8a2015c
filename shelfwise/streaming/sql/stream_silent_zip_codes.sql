SELECT zip_code, silent_since
FROM (SELECT DISTINCT zip_code, date_trunc('second', arrived_at) AS silent_since FROM page_views)
WHERE zip_code IS NOT NULL
QUALIFY coalesce(lead(silent_since) OVER (PARTITION BY zip_code ORDER BY silent_since), max(silent_since) OVER ())
        > silent_since + INTERVAL 30 MINUTE
