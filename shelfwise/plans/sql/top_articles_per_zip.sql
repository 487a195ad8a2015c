SELECT zip_code, (row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, doc_id))::INT AS rank, doc_id,
       count(*) AS views, count(*) / sum(count(*)) OVER (PARTITION BY zip_code) AS share
FROM page_views
WHERE zip_code IS NOT NULL AND doc_id IS NOT NULL
GROUP BY zip_code, doc_id
QUALIFY rank <= 5
