SELECT
    coalesce(node_address, 'unknown') AS node_address,
    date_trunc('hour', timezone('UTC', sent_at)) AS hour_start,
    count(*) AS attempts,
    count(*) FILTER (http_status BETWEEN 200 AND 299) AS succeeded,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM bulk_attempts)
GROUP BY ALL
