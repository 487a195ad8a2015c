SELECT term, doc_id, count(*) AS tf
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[a-z0-9à-ÿ]+')) AS term FROM {{article_merge}})
WHERE length(term) <= 512 AND term NOT IN (SELECT word FROM lexicon WHERE is_stop)
GROUP BY ALL
