SELECT t.transcript_id, t.tokenset_id, 'fs_tokenset_' || CAST(t.tokenset_id AS VARCHAR) AS fs_id,
       'ann_tokenset_tags' AS category, f.feats
FROM ({touched_tokensets}) t
JOIN (SELECT owner_id, string_agg('#' || tag_name, ' ' ORDER BY tag_name) AS feats
      FROM ({valid_tags}) v WHERE scope = 'tokenset' GROUP BY owner_id) f ON f.owner_id = t.tokenset_id
