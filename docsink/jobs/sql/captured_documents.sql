WITH bodies AS (
    SELECT request_id, url_path, string_split(body, chr(10)) AS lines FROM bulk_requests
),
pairs AS (
    SELECT *, unnest(range((len(lines) - 1) // 2)) AS pos FROM bodies
),
actions AS (
    SELECT *, TRY_CAST(lines[2 * pos + 1] AS JSON) -> '$.index._id' AS given_id FROM pairs
)
SELECT
    request_id,
    CAST(pos AS INTEGER) AS pos,
    nullif(regexp_extract(url_path, '[^/]+'), '') AS index_name,
    if(json_type(given_id) IN ('VARCHAR', 'BIGINT', 'UBIGINT'), given_id ->> '$', NULL) AS doc_id,
    lines[2 * pos + 2] AS doc
FROM actions
