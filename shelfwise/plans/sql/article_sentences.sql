WITH cut AS (
    SELECT doc_id, regexp_extract_all(text || ' ', '(?s).*?(?:[.?!][ \t\r\n]|$)') AS pieces FROM articles
), trimmed AS (
    SELECT doc_id, generate_subscripts(pieces, 1) AS place, trim(unnest(pieces), E' \t\r\n') AS sentence FROM cut
)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY place))::INT AS sentence_no, sentence,
       len(regexp_extract_all(sentence, '[^ \t\r\n]+'))::INT AS n_words
FROM trimmed
WHERE sentence <> ''
