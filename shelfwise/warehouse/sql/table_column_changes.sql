SELECT review_id, doc_id, rating::BIGINT AS stars, if(load_no = 2, text, NULL) AS text, load_no
FROM (SELECT *, if(arrived_at::DATE < max(arrived_at::DATE) OVER (), 1, 2) AS load_no FROM reviews)
