WITH RECURSIVE ballots AS (
    SELECT unnest([src, dst]) AS src, unnest([dst, src]) AS dst FROM {{complete_edges}}
), labelled(iteration, vertex, community) AS (
    SELECT DISTINCT 0, src, src FROM ballots
    UNION ALL
    SELECT iteration + 1, dst, first(community ORDER BY votes DESC, community)
    FROM (SELECT iteration, dst, community, count(*) AS votes FROM labelled JOIN ballots ON src = vertex GROUP BY ALL)
    WHERE iteration < 5
    GROUP BY iteration, dst
)
SELECT vertex, community FROM labelled WHERE iteration = 5
