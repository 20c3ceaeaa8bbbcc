SELECT
    index_name,
    CASE
        WHEN NOT regexp_matches(index_name, '_[0-9]{8}-[0-9]{6}$') THEN 'plain'
        WHEN len(aliases) > 0 THEN 'live'
        WHEN created_at > TIMESTAMPTZ '2024-11-30 02:00:00+00' THEN 'recent'
        ELSE 'dropped'
    END AS status,
    count(doc) AS n_docs,
    CAST(coalesce(sum(strlen(doc)), 0) AS BIGINT) AS doc_bytes
FROM index_catalog
LEFT JOIN index_docs USING (index_name)
GROUP BY ALL
