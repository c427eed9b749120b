SELECT token_id, coalesce(nullif(text_in_ortho, ''), nullif(ortho, ''), '') AS text FROM tokens
