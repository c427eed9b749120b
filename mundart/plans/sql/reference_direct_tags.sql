SELECT f.transcript_id, f.token_id, f.fs_id, f.category, f.feats
FROM ({token_features}) f WHERE f.token_id IN (SELECT token_id FROM ({first_tokens}) t)
