SELECT o.transcript_id, m.tokenset_id,
       string_agg('#t' || CAST(o.token_id AS VARCHAR), ' ' ORDER BY o.token_pos) AS target, count(*) AS n_tokens,
       CASE WHEN max(f.tokenset_id) IS NOT NULL THEN '#fs_tokenset_' || CAST(m.tokenset_id AS VARCHAR) END AS ana
FROM ({tokenset_members}) m
JOIN ({ordered}) o ON o.token_id = m.token_id
LEFT JOIN ({tokenset_features}) f ON f.transcript_id = o.transcript_id AND f.tokenset_id = m.tokenset_id
GROUP BY o.transcript_id, m.tokenset_id
