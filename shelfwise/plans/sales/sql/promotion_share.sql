SELECT date_trunc('month', l_shipdate)::DATE AS ship_month, sum(l_extendedprice * (1 - l_discount)) AS revenue,
       coalesce(sum(l_extendedprice * (1 - l_discount)) FILTER (p_type LIKE 'PROMO%'), 0) AS promo_revenue,
       100 * promo_revenue / nullif(revenue, 0) AS promo_percent
FROM lineitem JOIN part ON p_partkey = l_partkey
WHERE l_shipdate IS NOT NULL
GROUP BY ship_month
