WITH last_attempts AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n_attempts
    FROM (SELECT DISTINCT * FROM bulk_attempts)
    QUALIFY attempt_no = max(attempt_no) OVER (PARTITION BY request_id)
)
SELECT
    request_id,
    coalesce(n_attempts, 0) AS attempts,
    CASE
        WHEN attempt_no IS NULL THEN 'unsent'
        WHEN http_status BETWEEN 200 AND 299 THEN if(json_valid(reply), 'delivered', 'bad_reply')
        WHEN http_status = 404 THEN 'not_found'
        WHEN http_status BETWEEN 400 AND 499 AND http_status <> 429 THEN 'refused'
        WHEN http_status IS NULL AND id_column IS NULL THEN 'unsafe_timeout'
        WHEN attempt_no > coalesce(maximum_retries, 7) THEN 'exhausted'
        ELSE 'pending'
    END AS outcome,
    CASE
        WHEN outcome = 'pending'
        THEN CAST(least(1000 * pow(2, greatest(attempt_no, 1) - 1), 120000) AS BIGINT)
    END AS next_wait_ms
FROM bulk_requests
LEFT JOIN last_attempts USING (request_id)
LEFT JOIN load_runs USING (run_id)
