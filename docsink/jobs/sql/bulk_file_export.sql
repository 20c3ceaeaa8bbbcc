WITH caps AS (SELECT 1000 AS bulk_actions, 5242880 AS bulk_size),
files AS (
    SELECT
        task_id,
        batch_no,
        count(*) AS n_docs,
        string_agg(
            concat('{"index":{', '"_id":"' || id || '"', '}}', chr(10), doc, chr(10)),
            '' ORDER BY pos
        ) AS body
    FROM (${purchase_batches})
    GROUP BY task_id, batch_no
)
SELECT task_id, batch_no, n_docs, strlen(body) AS file_bytes, sha256(body) AS sha256 FROM files
