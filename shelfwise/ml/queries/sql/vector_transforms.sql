WITH points AS (
    SELECT point_id, features AS x, x[1] AS a, x[2] AS b, list_sum([abs(v) FOR v IN x]) AS size FROM {{complete_points}}
)
SELECT point_id, [v / if(size = 0, 1, size) FOR v IN x] AS unit_l1, [x[i + 1] * i FOR i IN range(10)] AS weighted,
       [round(sqrt(if(k = 0, 1, 2) / 10)
              * list_sum([x[i + 1] * cos(pi() * (2 * i + 1) * k / 20) FOR i IN range(10)]), 9)
        FOR k IN range(10)] AS cosine,
       [a, a * a, a * a * a, b, a * b, a * a * b, b * b, a * b * b, b * b * b] AS polynomial,
       flatten([[u * v FOR v IN x[4:6]] FOR u IN x[1:3]]) AS crossed
FROM points
