SELECT request_id, run_id, timezone('UTC', created_at) AS created_at
FROM bulk_requests AS request
ANTI JOIN bulk_attempts AS attempt
    ON attempt.request_id = request.request_id
    AND http_status BETWEEN 200 AND 299
    AND epoch_us(sent_at) - epoch_us(created_at) BETWEEN 0 AND 60000000
