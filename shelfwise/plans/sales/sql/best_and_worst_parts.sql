WITH means AS (
    SELECT p_partkey, p_name, avg(l_extendedprice * (1 - l_discount)) AS mean,
           row_number() OVER (ORDER BY round(mean, 8) DESC, p_partkey) AS from_top,
           row_number() OVER (ORDER BY round(mean, 8), p_partkey) AS from_bottom
    FROM lineitem JOIN part ON p_partkey = l_partkey
    GROUP BY p_partkey, p_name
    HAVING mean IS NOT NULL
)
SELECT best.from_top::INT AS rank, best.p_partkey AS best_partkey, best.p_name AS best_name, best.mean AS best_mean,
       worst.p_partkey AS worst_partkey, worst.p_name AS worst_name, worst.mean AS worst_mean
FROM means best JOIN means worst ON worst.from_bottom = best.from_top
WHERE best.from_top <= 10
