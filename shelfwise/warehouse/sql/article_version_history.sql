WITH events AS (
    SELECT doc_id, change_id, changed_at AS valid_from, op, text, category
    FROM article_changes
    WHERE doc_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT doc_id, NULL, NULL, 'upsert', text, category FROM articles
), ended AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY doc_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM events
)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY valid_from NULLS FIRST))::INT AS version_no,
       change_id, valid_from, valid_to, text, category
FROM ended
WHERE op = 'upsert'
