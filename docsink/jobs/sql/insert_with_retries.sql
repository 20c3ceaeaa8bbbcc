WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY task_id ORDER BY row_no) - 1) // 20 AS batch_no
    FROM purchases
),
requests AS (
    SELECT task_id, batch_no, count(*) AS n_docs, count(id) = count(*) AS is_repeatable
    FROM batched
    GROUP BY task_id, batch_no
)
SELECT
    task_id,
    batch_no,
    n_docs,
    CASE batch_no % 10
        WHEN 1 THEN 3
        WHEN 3 THEN if(is_repeatable, 2, 1)
        WHEN 7 THEN 8
        ELSE 1
    END AS attempts,
    CAST(1000 * ((1 << (attempts - 1)) - 1) AS BIGINT) AS waited_ms,
    CASE batch_no % 10
        WHEN 3 THEN if(is_repeatable, 'delivered', 'unsafe_timeout')
        WHEN 5 THEN 'refused'
        WHEN 7 THEN 'exhausted'
        WHEN 9 THEN 'not_found'
        ELSE 'delivered'
    END AS outcome
FROM requests
