WITH guessed AS (
    SELECT class_label AS actual, list_position(features, list_max(features[:3])) - 1 AS guess
    FROM {{complete_points}}
    WHERE class_label IN (0, 1, 2)
), classes AS (
    SELECT c::INT AS class_label, count(actual) AS support,
           [count(*) FILTER (guess = 0), count(*) FILTER (guess = 1), count(*) FILTER (guess = 2)] AS confusion,
           count(*) FILTER (guess = c) AS correct, (SELECT count(*) FROM guessed WHERE guess = c) AS predicted
    FROM range(3) every(c) LEFT JOIN guessed ON actual = c
    GROUP BY c
)
SELECT class_label, support, confusion, coalesce(correct / nullif(predicted, 0), 0) AS "precision",
       coalesce(correct / nullif(support, 0), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
       coalesce(sum(correct) OVER () / nullif(sum(support) OVER (), 0), 0) AS accuracy,
       coalesce(sum(f1 * support) OVER () / nullif(sum(support) OVER (), 0), 0) AS weighted_f1
FROM classes
