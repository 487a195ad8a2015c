SELECT msg_id, zip_code, row_number() OVER untied AS row_no, rank() OVER tied AS rank,
       dense_rank() OVER tied AS dense_rank, percent_rank() OVER tied AS percent_rank,
       cume_dist() OVER tied AS cume_dist, (ntile(4) OVER untied)::INT AS quartile
FROM page_views
WHERE isfinite(dwell)
WINDOW tied AS (PARTITION BY zip_code ORDER BY dwell DESC),
       untied AS (PARTITION BY zip_code ORDER BY dwell DESC, msg_id)
