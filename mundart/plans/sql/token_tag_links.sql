SELECT a.token_id, a.annotation_id, x.tag_id, g.tag_name, g.generation, x.layer_id, x.tag_seq
FROM annotations a
JOIN annotation_tags x ON x.annotation_id = a.annotation_id
JOIN tags g ON g.tag_id = x.tag_id
WHERE a.token_id IN (SELECT token_id FROM ({timed}) t)
  AND x.layer_id IN (SELECT layer_id FROM tag_layers)
