SELECT a.tokenset_id, a.annotation_id, x.tag_id, g.tag_name, g.generation, x.tag_seq, m.token_id
FROM annotations a
JOIN annotation_tags x ON x.annotation_id = a.annotation_id
JOIN tags g ON g.tag_id = x.tag_id
JOIN set_members m ON m.tokenset_id = a.tokenset_id
WHERE a.tokenset_id IN (SELECT tokenset_id FROM ({touched_tokensets}) s)
  AND x.layer_id IN (SELECT layer_id FROM tag_layers)
  AND m.token_id IN (SELECT token_id FROM tokens)
