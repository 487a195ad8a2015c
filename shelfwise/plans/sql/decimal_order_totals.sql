-- All amounts are whole hundredths.
WITH hundredths AS (
    SELECT l_orderkey,
           (try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2)) * 100)::HUGEINT AS price,
           (try_cast(l_discount::VARCHAR AS DECIMAL(12, 2)) * 100)::HUGEINT AS discount,
           (try_cast(l_tax::VARCHAR AS DECIMAL(12, 2)) * 100)::HUGEINT AS rate,
           (try_cast(l_quantity::VARCHAR AS DECIMAL(12, 2)) * 100)::HUGEINT AS quantity
    FROM lineitem
), priced AS (
    SELECT *, abs(price) * (100 - discount) AS exact,
           if(quantity IS NOT NULL AND discount BETWEEN 0 AND 100 AND rate BETWEEN 0 AND 100,
              sign(price) * ((exact + 49 + exact // 100 % 2) // 100), NULL) AS net
    FROM hundredths
), summed AS (
    SELECT l_orderkey, count(net) AS usable_lines, count(*) - count(net) AS skipped_lines,
           coalesce(sum(net), 0) AS nets, coalesce(sum(sign(net) * ((abs(net) * rate + 50) // 100)), 0) AS taxes,
           nullif(sum(quantity) FILTER (net IS NOT NULL), 0) AS units
    FROM priced
    GROUP BY l_orderkey
)
SELECT l_orderkey, usable_lines, skipped_lines,
       (nets::DECIMAL(24) * 0.01)::DECIMAL(24, 2) AS net_total,
       (taxes::DECIMAL(24) * 0.01)::DECIMAL(24, 2) AS tax_total,
       (net_total + tax_total)::DECIMAL(24, 2) AS gross_total,
       ((sign(nets * units) * ((abs(nets) * 20000 + abs(units)) // (2 * abs(units))))::DECIMAL(28) * 0.0001)
           ::DECIMAL(28, 4) AS net_per_unit
FROM summed
