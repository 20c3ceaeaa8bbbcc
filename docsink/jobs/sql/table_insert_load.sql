WITH stored AS (SELECT doc_id, doc FROM index_docs WHERE index_name = 'ledger')
SELECT
    doc_id,
    coalesce(loaded.doc, stored.doc) AS doc,
    CASE
        WHEN loaded.doc IS NULL THEN 'kept'
        WHEN stored.doc IS NULL THEN 'created'
        ELSE 'overwritten'
    END AS outcome
FROM (${last_purchases}) AS loaded
FULL JOIN stored USING (doc_id)
