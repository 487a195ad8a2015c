WITH RECURSIVE chains(ancestor, descendant, passed) AS (
    SELECT invited_by, user_id, [invited_by] FROM readers WHERE invited_by IS NOT NULL
    UNION ALL
    SELECT invited_by, descendant, list_append(passed, invited_by)
    FROM chains JOIN readers ON user_id = ancestor
    WHERE NOT list_contains(passed, invited_by)
)
SELECT ancestor, descendant, len(passed)::INT AS hops FROM chains
