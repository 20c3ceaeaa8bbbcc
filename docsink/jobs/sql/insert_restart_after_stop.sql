WITH marked AS (
    SELECT
        task_id,
        id,
        row_number() OVER (PARTITION BY task_id ORDER BY row_no)
            <= count(*) OVER (PARTITION BY task_id) // 2 // 100 * 100 AS is_sent_twice,
        row_number() OVER (PARTITION BY id ORDER BY task_id DESC, row_no DESC) = 1 AS is_last
    FROM purchases
)
SELECT
    task_id,
    count(*) FILTER (is_sent_twice) AS sent_before_stop,
    count(*) AS inserted,
    count(id) FILTER (is_last) AS keyed_docs,
    count(*) FILTER (id IS NULL) + count(*) FILTER (id IS NULL AND is_sent_twice) AS unkeyed_docs
FROM marked
GROUP BY task_id
