SELECT country, category, count(*) AS n_rows, count(DISTINCT view_id) AS views, count(DISTINCT user_id) AS users,
       coalesce(sum(dwell) FILTER (isfinite(dwell) AND dwell >= 0), 0) AS total_dwell
FROM page_views LEFT JOIN readers USING (user_id) LEFT JOIN articles USING (doc_id)
GROUP BY country, category
