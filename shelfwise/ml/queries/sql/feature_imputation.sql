WITH known AS (
    SELECT point_id, if(isfinite(target), target, NULL) AS t, if(isfinite(duration), duration, NULL) AS d,
           if(isfinite(weight), weight, NULL) AS w
    FROM labeled_points
)
SELECT point_id, coalesce(t, (SELECT avg(t) FROM known)) AS target,
       coalesce(d, (SELECT list(d ORDER BY d)[(count(d) + 1) // 2] FROM known)) AS duration,
       coalesce(w, (SELECT w FROM known GROUP BY w ORDER BY count(w) DESC, w LIMIT 1)) AS weight,
       (t IS NULL)::INT + (d IS NULL)::INT + (w IS NULL)::INT AS n_missing
FROM known
