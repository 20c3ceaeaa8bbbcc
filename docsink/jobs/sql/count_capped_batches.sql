WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY task_id ORDER BY row_no) - 1) // 1000 AS batch_no
    FROM purchases
)
SELECT
    task_id, batch_no, count(*) AS n_docs, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM batched
GROUP BY ALL
