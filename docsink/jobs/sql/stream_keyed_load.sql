SELECT
    coalesce(CAST(id AS VARCHAR), concat_ws('-', 'row', task_id, row_no)) AS doc_id,
    task_id,
    row_no,
    doc
FROM (${purchase_documents})
QUALIFY row_number() OVER (
    PARTITION BY doc_id ORDER BY event_time DESC NULLS LAST, task_id DESC, row_no DESC
) = 1
