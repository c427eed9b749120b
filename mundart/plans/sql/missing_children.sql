SELECT e.parent_pos, c.tag_id AS parent_id, e.child_ord, e.child_id
FROM ({resolve_children}) e JOIN tag_catalog c ON c.catalog_pos = e.parent_pos
WHERE e.child_pos IS NULL AND e.parent_pos IN (SELECT catalog_pos FROM ({expand_taxonomy}) x)
