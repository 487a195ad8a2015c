WITH entries AS (
    SELECT user_id, unnest(pieces) AS entry, generate_subscripts(pieces, 1) AS place
    FROM (SELECT user_id, string_split(concat('theme=light;mail=on;', settings), ';') AS pieces FROM readers)
), effective AS (
    SELECT user_id, split_part(entry, '=', 1) AS key, arg_max(entry[strpos(entry, '=') + 1:], place) AS value
    FROM entries
    WHERE strpos(entry, '=') > 1
    GROUP BY ALL
), listed AS (
    SELECT user_id, list(key ORDER BY key) AS setting_keys, list(value ORDER BY key) AS setting_values
    FROM effective
    GROUP BY user_id
), tagged AS (
    SELECT r.user_id, list_sort(list_distinct(coalesce(r.interests, []))) AS tags,
           list_distinct(coalesce(inviter.interests, [])) AS theirs
    FROM readers r LEFT JOIN readers inviter ON inviter.user_id = r.invited_by
)
SELECT user_id, tags, [tag FOR tag IN tags IF list_contains(theirs, tag)] AS shared_tags,
       [tag FOR tag IN tags IF NOT list_contains(theirs, tag)] AS own_tags,
       coalesce(list_sum([length(tag) FOR tag IN tags]), 0)::INT AS tag_chars, setting_keys, setting_values
FROM tagged JOIN listed USING (user_id)
