WITH caps AS (SELECT 100 AS bulk_actions, 18000 AS bulk_size)
SELECT task_id, row_no, doc_bytes, batch_no, pos FROM (${purchase_batches})
