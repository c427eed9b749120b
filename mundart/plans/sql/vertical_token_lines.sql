WITH c AS ({annotation_columns}),
     t AS (SELECT item_id, start, "end" FROM ({resolve_times}) x WHERE item = 'token')
SELECT token_id, file_id, word, lemma, pos, tagset, feats, tm_start, tm_end,
       concat_ws(chr(9), replace(replace(replace(word, chr(9), ' '), chr(13), ' '), chr(10), ' '), replace(replace(replace(lemma, chr(9), ' '), chr(13), ' '), chr(10), ' '), replace(replace(replace(pos, chr(9), ' '), chr(13), ' '), chr(10), ' '), replace(replace(replace(tagset, chr(9), ' '), chr(13), ' '), chr(10), ' '), replace(replace(replace(feats, chr(9), ' '), chr(13), ' '), chr(10), ' '), replace(replace(replace(tm_start, chr(9), ' '), chr(13), ' '), chr(10), ' '),
                 replace(replace(replace(tm_end, chr(9), ' '), chr(13), ' '), chr(10), ' ')) AS line
FROM (SELECT v.token_id, 'transcript_' || CAST(v.transcript_id AS VARCHAR) || '.xml' AS file_id, v.word, v.lemma,
             v.pos, c.tagset, c.feats, t.start AS tm_start, t."end" AS tm_end
      FROM ({vertical_nodes}) v JOIN c ON c.token_id = v.token_id LEFT JOIN t ON t.item_id = v.token_id
      WHERE v.kind IN ('w', 'pc')) r
