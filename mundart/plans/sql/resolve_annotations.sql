SELECT x.token_id, x.transcript_id, CAST(x.ref_pos AS INTEGER) AS ref_pos, d.fs_id, d.category, d.feats
FROM (SELECT token_id, transcript_id, unnest(p) AS fs_id, unnest(range(len(p))) AS ref_pos
      FROM (SELECT token_id, transcript_id,
                   list_filter(string_split_regex(replace(ana, '#', ''), '{ws}+'), lambda s: s <> '') AS p
            FROM ({annotation_refs}) a WHERE ana IS NOT NULL) q) x
JOIN ({feature_declarations}) d ON d.transcript_id = x.transcript_id AND d.fs_id = x.fs_id
