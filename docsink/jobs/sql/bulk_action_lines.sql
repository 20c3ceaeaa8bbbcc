WITH keyed AS (
    SELECT
        task_id,
        row_no,
        unnest(['id', 'event_time', 'comment_text']) AS id_column,
        unnest([CAST(id AS VARCHAR), event_time_text, comment_text]) AS doc_id
    FROM (${purchase_documents})
)
SELECT *, concat('{"index":{', '"_id":' || to_json(doc_id), '}}') AS action_line FROM keyed
