WITH winning AS (
    SELECT *
    FROM article_changes
    WHERE doc_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT doc_id, text, category, featured, 'kept' AS action
FROM articles ANTI JOIN winning USING (doc_id)
UNION ALL
SELECT w.doc_id, w.text, w.category, a.featured, if(a.doc_id IS NULL, 'inserted', 'updated')
FROM winning w LEFT JOIN articles a ON a.doc_id = w.doc_id
WHERE op = 'upsert'
