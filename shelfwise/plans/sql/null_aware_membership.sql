SELECT user_id,
       (SELECT count(*) FROM reviews WHERE reviews.user_id = r.user_id) AS n_reviews,
       EXISTS (FROM page_views WHERE page_views.user_id = r.user_id)
           AND (EXISTS (FROM reviews WHERE reviews.user_id = r.user_id)
                OR EXISTS (FROM follow_edges WHERE src = r.user_id)) AS engaged,
       user_id IN (SELECT invited_by FROM readers) AS is_inviter,
       user_id NOT IN (SELECT dst FROM follow_edges) AS never_followed
FROM readers r
