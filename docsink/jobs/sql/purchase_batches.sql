-- The purchase documents with batch_no and pos, under the one row of a table named caps.
WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER along_task AS place,
        sum(doc_bytes) OVER along_task - doc_bytes AS bytes_before
    FROM (${purchase_documents})
    WINDOW along_task AS (PARTITION BY task_id ORDER BY row_no)
),
starts AS (
    SELECT task_id, CAST(0 AS BIGINT) AS batch_no, place, bytes_before FROM ranked WHERE place = 1
    UNION ALL
    SELECT s.task_id, s.batch_no + 1, min(r.place), min(r.bytes_before)
    FROM starts AS s
    JOIN ranked AS r USING (task_id)
    WHERE r.place - s.place >= (SELECT bulk_actions FROM caps)
        OR r.bytes_before - s.bytes_before >= (SELECT bulk_size FROM caps)
    GROUP BY s.task_id, s.batch_no
)
SELECT r.*, s.batch_no, CAST(r.place - s.place AS INTEGER) AS pos
FROM ranked AS r
ASOF JOIN starts AS s ON r.task_id = s.task_id AND r.place >= s.place
