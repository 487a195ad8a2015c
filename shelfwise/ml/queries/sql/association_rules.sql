WITH itemsets AS {{frequent_itemsets}}, split AS (
    SELECT *, [tag FOR tag IN tags IF tag <> consequent] AS antecedent
    FROM (SELECT *, unnest(tags) AS consequent FROM itemsets)
)
SELECT antecedent, consequent, split.support, split.baskets / given.baskets AS confidence,
       confidence / alone.support AS lift
FROM split JOIN itemsets given ON given.tags = antecedent JOIN itemsets alone ON alone.tags = [consequent]
WHERE split.baskets * 5 >= given.baskets * 3
