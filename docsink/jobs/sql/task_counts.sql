WITH caps AS (SELECT 1000 AS bulk_actions, 5242880 AS bulk_size)
SELECT
    task_id,
    count(*) AS inserted,
    count(DISTINCT batch_no) AS n_requests,
    CAST(sum(doc_bytes) AS BIGINT) AS doc_bytes,
    (SELECT count(*) FROM purchases) AS load_total
FROM (${purchase_batches})
GROUP BY task_id
