SELECT lineitem.*, l_extendedprice * (1 - l_discount) AS line_revenue, year(o_orderdate)::INT AS order_year,
       seller.n_name AS supplier_nation, seller_region.r_name AS supplier_region,
       buyer.n_name AS customer_nation, buyer_region.r_name AS customer_region
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN supplier ON s_suppkey = l_suppkey
JOIN nation buyer ON buyer.n_nationkey = c_nationkey
JOIN nation seller ON seller.n_nationkey = s_nationkey
LEFT JOIN region buyer_region ON buyer_region.r_regionkey = buyer.n_regionkey
LEFT JOIN region seller_region ON seller_region.r_regionkey = seller.n_regionkey
