WITH caps AS (SELECT 1000 AS bulk_actions, 5242880 AS bulk_size)
SELECT
    task_id,
    batch_no,
    '/last_purchase/purchase/_bulk' AS url_path,
    count(*) AS n_docs,
    CAST(sum(doc_bytes) AS BIGINT) AS doc_bytes,
    string_agg(
        concat('{"index":{', '"_id":"' || account || '"', '}}', chr(10), doc, chr(10)),
        '' ORDER BY pos
    ) AS body
FROM (${purchase_batches})
GROUP BY task_id, batch_no
