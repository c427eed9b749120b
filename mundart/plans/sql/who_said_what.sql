SELECT u.transcript_id, u.utt_no, u.speaker_id, coalesce(l.sex, 'UNK') AS sex, coalesce(l.age, 'UNK') AS age,
       coalesce(l.name, 'UNK') AS name, u.start_us, u.end_us, coalesce(w.text, '') AS text
FROM ({utterances}) u
LEFT JOIN ({labels}) l ON l.speaker_id = u.speaker_id
LEFT JOIN (SELECT transcript_id, utt_no, string_agg(word, ' ' ORDER BY token_pos) AS text
           FROM (SELECT transcript_id, utt_no, token_pos,
                        nullif(regexp_replace(coalesce(nullif(text_in_ortho, ''), nullif(ortho, ''), ''),
                                              '^{ws}+|{ws}+$', '', 'g'), '') AS word
                 FROM ({segmented}) s) words
           GROUP BY transcript_id, utt_no) w ON w.transcript_id = u.transcript_id AND w.utt_no = u.utt_no
