WITH RECURSIVE held AS (
    SELECT user_id, unnest(list_distinct(interests)) AS tag FROM readers
), total AS (
    SELECT count(interests) AS n FROM readers
), grown(user_id, tags) AS (
    SELECT user_id, []::VARCHAR[] FROM readers
    UNION ALL
    SELECT user_id, list_append(tags, tag) AS longer
    FROM grown JOIN held USING (user_id)
    WHERE len(tags) = 0 OR tag > tags[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) * 5 >= (FROM total)
)
SELECT tags, len(tags)::INT AS size, count(*) AS baskets, count(*) / (FROM total) AS support
FROM grown
WHERE len(tags) > 0
GROUP BY tags
