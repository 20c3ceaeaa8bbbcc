WITH pairs AS (
    SELECT
        index_name AS new_index,
        lag(index_name) OVER (PARTITION BY index_name[:-17] ORDER BY index_name) AS old_index
    FROM index_catalog
    WHERE regexp_matches(index_name, '_[0-9]{8}-[0-9]{6}$')
    QUALIFY old_index IS NOT NULL
),
matched AS (
    SELECT new_index, older.doc AS old_doc, newer.doc AS new_doc
    FROM (SELECT * FROM pairs JOIN index_docs ON index_name = old_index) AS older
    FULL JOIN (SELECT * FROM pairs JOIN index_docs ON index_name = new_index) AS newer
        USING (new_index, doc_id)
)
SELECT
    new_index,
    old_index,
    count(new_doc) FILTER (old_doc IS NULL) AS n_added,
    count(old_doc) FILTER (new_doc IS NULL) AS n_removed,
    count(*) FILTER (old_doc <> new_doc) AS n_changed,
    count(*) FILTER (old_doc = new_doc) AS n_same
FROM pairs
LEFT JOIN matched USING (new_index)
GROUP BY new_index, old_index
