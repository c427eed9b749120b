SELECT *, CAST(row_number() OVER (PARTITION BY transcript_id ORDER BY coalesce(start_us, 0), coalesce(token_seq, 0),
       coalesce(speaker_id, 0), start_us NULLS LAST, end_us NULLS LAST, token_id) - 1 AS INTEGER) AS token_pos
FROM ({timed}) timed
