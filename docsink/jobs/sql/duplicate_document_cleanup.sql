SELECT index_name, doc_id, min(doc_id) OVER (PARTITION BY index_name, doc) AS kept_id
FROM index_docs
QUALIFY doc_id <> kept_id
