SELECT index_name, false AS behind_alias, doc_id, doc
FROM index_docs
JOIN index_catalog USING (index_name)
WHERE NOT list_contains(aliases, 'storefront')
UNION ALL
SELECT 'storefront_20241201-020000', true, doc_id, doc FROM (${last_purchases})
