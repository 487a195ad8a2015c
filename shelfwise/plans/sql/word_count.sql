SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(regexp_replace(text, '\r\n|\n|\r', ' ', 'g'), ' ')) AS word FROM articles)
GROUP BY word
