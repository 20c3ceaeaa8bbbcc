WITH stored AS (SELECT doc_id, doc FROM index_docs WHERE index_name = 'ledger')
SELECT doc_id, if(stored.doc IS NULL, 'new', 'changed') AS change_kind, wanted.doc
FROM (${last_purchases}) AS wanted
LEFT JOIN stored USING (doc_id)
WHERE doc_id IS NOT NULL AND wanted.doc IS DISTINCT FROM stored.doc
