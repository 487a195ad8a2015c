WITH cut AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[a-z0-9à-ÿ]+') AS tokens FROM articles
), positioned AS (
    SELECT doc_id, (generate_subscripts(tokens, 1) - 1)::INT AS position, unnest(tokens) AS term FROM cut
)
SELECT *, length(term) <= 512 AND term NOT IN (SELECT word FROM lexicon WHERE is_stop) AS indexed
FROM positioned
