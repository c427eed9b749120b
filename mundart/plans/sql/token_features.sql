SELECT w.transcript_id, w.token_id, 'fs_' || CAST(w.token_id AS VARCHAR) || '_ann' AS fs_id, 'ann_tags' AS category,
       string_agg('#' || a.tag_name, ' ' ORDER BY a.tag_seqs[1] NULLS LAST, a.tag_name) AS feats
FROM ({token_tag_arrays}) a
JOIN (SELECT t.token_id, t.transcript_id FROM ({timed}) t JOIN ({classify_tokens}) k ON k.token_id = t.token_id
      WHERE k.kind = 'w') w ON w.token_id = a.token_id
WHERE a.tag_name <> '' AND lower(a.tag_name) IN (SELECT tag_key FROM ({tag_vocabulary}) v)
GROUP BY w.transcript_id, w.token_id
