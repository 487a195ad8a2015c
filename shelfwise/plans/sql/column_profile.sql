WITH listed AS (
    SELECT count(*) AS n_rows,
           unnest(['l_quantity', 'l_extendedprice', 'l_discount', 'l_tax']) AS column_name,
           unnest([list(l_quantity), list(l_extendedprice), list(l_discount), list(l_tax)]) AS raw
    FROM lineitem
), sorted AS (
    SELECT *, list_sort([x FOR x IN coalesce(raw, []) IF isfinite(x)]) AS finite FROM listed
)
SELECT column_name, len(finite) AS n, n_rows - n AS missing, list_avg(finite) AS mean,
       list_stddev_samp(finite) AS stddev, finite[1] AS min_value, finite[ceil(0.25 * n)::BIGINT] AS p25,
       finite[ceil(0.5 * n)::BIGINT] AS p50, finite[ceil(0.75 * n)::BIGINT] AS p75, finite[n] AS max_value
FROM sorted
