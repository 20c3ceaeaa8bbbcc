WITH loaded AS (${purchase_documents}),
afterwards AS (
    SELECT doc FROM index_docs WHERE index_name = 'ledger'
    UNION ALL SELECT doc FROM loaded
    UNION ALL SELECT doc FROM loaded
)
SELECT doc, count(*) AS copies, count(*) AS distinct_ids FROM afterwards GROUP BY doc
