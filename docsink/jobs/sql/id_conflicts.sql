WITH marked AS (
    SELECT *, row_no = max(row_no) OVER (PARTITION BY id, task_id) AS is_last_word
    FROM (${purchase_documents})
    WHERE id IS NOT NULL
)
SELECT
    id,
    count(*) AS n_rows,
    count(DISTINCT task_id) AS n_tasks,
    count(DISTINCT doc) AS n_versions,
    count(DISTINCT doc) FILTER (is_last_word) > 1 AS contested
FROM marked
GROUP BY id
HAVING count(*) > 1
