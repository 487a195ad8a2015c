WITH lines AS (
    SELECT *, CASE WHEN abs(l_extendedprice) < 1e8 AND abs(l_quantity) < 1e8
        THEN round(l_extendedprice * l_quantity * 100)::HUGEINT END AS amount
    FROM lineitem
), totals AS (
    SELECT l_suppkey, l_linestatus, count(amount) AS n_amounts, try_cast(sum(amount) AS BIGINT) AS total,
        try_cast(sum(amount * amount) AS BIGINT) AS total_squares, avg(amount) AS mean_amount,
        product(1 - l_discount) FILTER (l_discount BETWEEN 0 AND 1) AS product
    FROM lines GROUP BY ALL
)
SELECT l_suppkey, l_linestatus, n_amounts, total, total_squares,
    n_amounts > 0 AND (total IS NULL OR total_squares IS NULL) AS overflowed, mean_amount,
    if(product < 1e-300, 0, product) AS discount_product
FROM totals
