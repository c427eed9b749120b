SELECT transcript_id, utt_no, min(speaker_id) AS speaker_id,
       first(start_us ORDER BY token_pos) AS start_us, last(end_us ORDER BY token_pos) AS end_us,
       count(*) AS n_tokens, min(token_pos) AS first_pos, max(token_pos) AS last_pos
FROM ({segmented}) s GROUP BY transcript_id, utt_no
