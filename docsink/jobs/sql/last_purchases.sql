-- What a load of the purchases by id leaves: each id's last row, and every row without an id.
SELECT *, CAST(id AS VARCHAR) AS doc_id
FROM (${purchase_documents})
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY task_id DESC, row_no DESC) = 1
