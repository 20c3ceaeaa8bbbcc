WITH stored AS (SELECT doc_id, doc FROM index_docs WHERE index_name = 'last_purchase'),
newest AS (
    SELECT
        CAST(account AS VARCHAR) AS doc_id,
        doc,
        if(account IS NULL, 1, count(*) OVER (PARTITION BY account)) AS n_writes
    FROM (${purchase_documents})
    QUALIFY account IS NULL OR row_number() OVER (
        PARTITION BY account ORDER BY event_time DESC NULLS LAST, task_id DESC, row_no DESC
    ) = 1
)
SELECT doc_id, coalesce(newest.doc, stored.doc) AS doc, coalesce(n_writes, 0) AS n_writes
FROM newest
FULL JOIN stored USING (doc_id)
