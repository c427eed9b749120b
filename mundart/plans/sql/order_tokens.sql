SELECT token_id, transcript_id, token_pos FROM ({ordered}) o
