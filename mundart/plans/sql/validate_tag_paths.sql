WITH e AS (SELECT annotation_id, layer_id, tag_id,
                  CAST(row_number() OVER (PARTITION BY annotation_id, layer_id ORDER BY tag_seq NULLS LAST, tag_id) - 1
                       AS INTEGER) AS place
           FROM annotation_tags WHERE tag_id IN (SELECT tag_id FROM tags))
SELECT annotation_id, layer_id, place, tag_id,
       CASE WHEN tag_id IN (SELECT tag_id FROM ({expand_taxonomy}) n) THEN 'misplaced' ELSE 'unknown' END AS reason
FROM e
WHERE tag_id NOT IN (SELECT tag_id FROM ({taxonomy_roots}) r)
  AND NOT EXISTS (SELECT 1 FROM e p JOIN ({allowed_children}) a ON a.parent_id = p.tag_id
                  WHERE p.annotation_id = e.annotation_id AND p.layer_id IS NOT DISTINCT FROM e.layer_id
                    AND p.place < e.place AND a.child_id = e.tag_id)
