WITH retried AS (
    SELECT * FROM bulk_attempts QUALIFY attempt_no < max(attempt_no) OVER (PARTITION BY request_id)
),
timeouts AS (
    SELECT request_id, count(DISTINCT attempt_no) AS retried_timeouts
    FROM retried
    WHERE http_status IS NULL
    GROUP BY request_id
),
unkeyed AS (
    SELECT request_id, count(*) AS unkeyed_docs
    FROM (${captured_documents})
    WHERE doc_id IS NULL
    GROUP BY request_id
)
SELECT
    request_id,
    run_id,
    retried_timeouts,
    unkeyed_docs,
    retried_timeouts * unkeyed_docs AS max_extra_copies
FROM bulk_requests
JOIN timeouts USING (request_id)
JOIN unkeyed USING (request_id)
