SELECT l_orderkey, l_linenumber, measure, amount
FROM lineitem UNPIVOT (amount FOR measure IN (l_quantity, l_extendedprice, l_discount, l_tax))
