SELECT e.parent_pos, e.child_ord, e.child_id,
       CAST(coalesce(min(CASE WHEN c.tag_ebene_id IS NOT DISTINCT FROM p.tag_ebene_id THEN c.catalog_pos END),
                     min(c.catalog_pos)) AS INTEGER) AS child_pos
FROM ({taxonomy_edges}) e
JOIN tag_catalog p ON p.catalog_pos = e.parent_pos
LEFT JOIN tag_catalog c ON c.tag_id = e.child_id
GROUP BY e.parent_pos, e.child_ord, e.child_id
