SELECT DISTINCT p.tag_id AS parent_id, c.tag_id AS child_id, false AS is_wildcard
FROM ({resolve_children}) e
JOIN tag_catalog p ON p.catalog_pos = e.parent_pos
JOIN tag_catalog c ON c.catalog_pos = e.child_pos
WHERE e.child_pos IS NOT NULL AND e.parent_pos IN (SELECT catalog_pos FROM ({expand_taxonomy}) x)
