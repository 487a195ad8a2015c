WITH RECURSIVE links AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS targets FROM (SELECT DISTINCT src, dst FROM {{complete_edges}})
), ranks(iteration, vertex, rank) AS (
    SELECT DISTINCT 0, src, 1::DOUBLE FROM links
    UNION ALL
    SELECT iteration + 1, dst, 0.15 + 0.85 * sum(rank / targets)
    FROM ranks JOIN links ON src = vertex
    WHERE iteration < 10
    GROUP BY iteration, dst
)
SELECT vertex, rank FROM ranks WHERE iteration = 10
