WITH r AS ({resolve_annotations}),
     ts AS (SELECT token_id, string_agg(feats, '|' ORDER BY ref_pos) AS v FROM r
            WHERE category = 'ann_tokenset_tags' GROUP BY token_id),
     fs AS (SELECT token_id, string_agg(feats, '|' ORDER BY ref_pos) AS v FROM r
            WHERE category = 'ann_tags' GROUP BY token_id)
SELECT n.token_id, coalesce(ts.v, '-') AS tagset, coalesce(fs.v, '-') AS feats
FROM ({vertical_nodes}) n LEFT JOIN ts ON ts.token_id = n.token_id LEFT JOIN fs ON fs.token_id = n.token_id
WHERE n.kind IN ('w', 'pc')
