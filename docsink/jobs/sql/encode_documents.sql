SELECT task_id, row_no, doc, doc_bytes FROM (${purchase_documents})
