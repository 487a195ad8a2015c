WITH joined AS (
    SELECT DISTINCT unnest([src, dst]) AS src, unnest([dst, src]) AS dst FROM {{complete_edges}}
), corners AS (
    SELECT unnest([ab.src, ab.dst, bc.dst]) AS corner
    FROM joined ab JOIN joined bc ON bc.src = ab.dst JOIN joined ac ON ac.src = ab.src AND ac.dst = bc.dst
    WHERE ab.src < ab.dst AND bc.src < bc.dst
)
SELECT vertex, count(corner) AS triangles
FROM (SELECT DISTINCT src AS vertex FROM joined) LEFT JOIN corners ON corner = vertex
GROUP BY vertex
