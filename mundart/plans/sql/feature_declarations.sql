SELECT transcript_id,
       CAST(row_number() OVER (PARTITION BY transcript_id ORDER BY section, k1, k2 NULLS LAST, k3) - 1 AS INTEGER)
           AS fs_pos,
       fs_id, category, feats
FROM (SELECT f.transcript_id, 0 AS section, l.token_id AS k1, l.tag_seq AS k2, f.tokenset_id AS k3,
             f.fs_id, f.category, f.feats
      FROM ({tokenset_features}) f
      LEFT JOIN (SELECT tokenset_id, token_id, tag_seq,
                        row_number() OVER (PARTITION BY tokenset_id ORDER BY token_id, tag_seq NULLS LAST) AS rn
                 FROM ({tokenset_tag_links}) x) l ON l.tokenset_id = f.tokenset_id AND l.rn = 1
      UNION ALL
      SELECT f.transcript_id, 1 AS section, o.token_pos AS k1, NULL AS k2, f.token_id AS k3, f.fs_id, f.category, f.feats
      FROM ({token_features}) f JOIN ({ordered}) o ON o.token_id = f.token_id) d
