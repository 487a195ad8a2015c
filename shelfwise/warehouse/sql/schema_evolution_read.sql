SELECT review_id, layout, if(layout = 1, doc_id, NULL) AS doc_id, rating, if(layout = 2, user_id, NULL) AS user_id,
       if(layout = 2, text, NULL) AS text
FROM (SELECT *, if(arrived_at::DATE = min(arrived_at::DATE) OVER (), 1, 2) AS layout FROM reviews)
