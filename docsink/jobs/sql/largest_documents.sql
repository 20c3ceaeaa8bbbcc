SELECT
    CAST(row_number() OVER (ORDER BY doc_bytes DESC, task_id, row_no) AS INTEGER) AS size_rank,
    task_id,
    row_no,
    id,
    doc_bytes
FROM (${purchase_documents})
QUALIFY size_rank <= 100
