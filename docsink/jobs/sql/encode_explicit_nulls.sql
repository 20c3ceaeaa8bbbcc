WITH filled AS (
    SELECT
        task_id,
        row_no,
        doc_bytes,
        '{"id":' || coalesce(CAST(id AS VARCHAR), 'null')
            || ',"account":' || coalesce(CAST(account AS VARCHAR), 'null')
            || ',"event_time":' || coalesce('"' || event_time_text || '"', 'null')
            || ',"purchase":' || coalesce('"' || purchase_text || '"', 'null')
            || ',"flg":' || coalesce(CAST(flg AS VARCHAR), 'null')
            || ',"score":' || coalesce(score_text, 'null')
            || ',"comment_text":' || coalesce(CAST(to_json(comment_text) AS VARCHAR), 'null')
            || '}' AS doc,
        list_sum(CAST([
            id IS NULL, account IS NULL, event_time IS NULL, purchase IS NULL,
            flg IS NULL, score IS NULL, comment_text IS NULL
        ] AS INTEGER[])) AS n_nulls
    FROM (${purchase_documents})
)
SELECT
    task_id,
    row_no,
    doc,
    CAST(n_nulls AS INTEGER) AS n_nulls,
    strlen(doc) - doc_bytes AS extra_bytes
FROM filled
