SELECT unnest(['parquet', 'orc', 'json', 'csv', 'sequence']) AS format, doc_id, category, featured,
       length(text) AS text_chars, md5(text) AS text_md5
FROM articles
