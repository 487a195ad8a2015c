WITH unsteady AS (
    SELECT l_partkey, date_trunc('month', l_shipdate)::DATE AS month_start, avg(l_quantity) AS mean_quantity,
           stddev_samp(l_quantity) / nullif(mean_quantity, 0) AS variation
    FROM lineitem
    GROUP BY l_partkey, month_start
    HAVING round(variation, 9) > 1
)
SELECT this.*, later.mean_quantity AS next_mean, later.variation AS next_variation
FROM unsteady this
JOIN unsteady later ON later.l_partkey = this.l_partkey AND later.month_start = this.month_start + INTERVAL 1 MONTH
