WITH monthly AS (
    SELECT p_type, p_brand, date_trunc('month', l_shipdate)::DATE AS month_start, sum(l_extendedprice) AS month_sales
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE l_shipdate IS NOT NULL AND l_extendedprice IS NOT NULL AND p_type IS NOT NULL AND p_brand IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg(month_sales) FILTER (year(month_start) = 1999) OVER (PARTITION BY p_type, p_brand) AS year_mean,
       lag(month_sales) OVER in_order AS previous_sales, lead(month_sales) OVER in_order AS next_sales
FROM monthly
WINDOW in_order AS (PARTITION BY p_type, p_brand ORDER BY month_start)
QUALIFY year(month_start) = 1999 AND year_mean > 0 AND abs(month_sales - year_mean) > 0.1 * year_mean
