WITH routed AS (
    SELECT
        *,
        'ledger-' || coalesce(replace(event_time_text[:10], '-', '.'), 'undated') AS index_name
    FROM (${purchase_documents})
),
marked AS (
    SELECT
        *,
        id IS NULL OR row_number() OVER (
            PARTITION BY index_name, id ORDER BY task_id DESC, row_no DESC
        ) = 1 AS is_stored,
        id IS NOT NULL AND count(DISTINCT index_name) OVER (PARTITION BY id) > 1 AS is_elsewhere
    FROM routed
)
SELECT
    index_name,
    count(*) AS inserted,
    count(*) FILTER (is_stored) AS stored_docs,
    CAST(sum(doc_bytes) FILTER (is_stored) AS BIGINT) AS stored_bytes,
    count(*) FILTER (is_stored AND is_elsewhere) AS ids_elsewhere
FROM marked
GROUP BY index_name
