WITH RECURSIVE node(path, catalog_pos, seen) AS (
  SELECT [root_no], catalog_pos, [catalog_pos] FROM ({taxonomy_roots}) r
  UNION ALL
  SELECT list_append(n.path, e.child_ord), e.child_pos, list_append(n.seen, e.child_pos)
  FROM node n JOIN ({resolve_children}) e ON e.parent_pos = n.catalog_pos
  WHERE e.child_pos IS NOT NULL AND NOT list_contains(n.seen, e.child_pos)
)
SELECT n.path, n.catalog_pos, c.tag_id, CAST(len(n.path) - 1 AS INTEGER) AS depth
FROM node n JOIN tag_catalog c ON c.catalog_pos = n.catalog_pos
