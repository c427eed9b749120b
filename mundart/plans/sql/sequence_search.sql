WITH t AS (SELECT v.token_id, v.word, v.pos, s.transcript_id, s.utt_no, s.speaker_id,
                  'transcript_' || CAST(s.transcript_id AS VARCHAR) || '.xml' AS file_id,
                  row_number() OVER (ORDER BY 'transcript_' || CAST(s.transcript_id AS VARCHAR) || '.xml', s.token_pos)
                  - 1 AS n
           FROM ({vertical_nodes}) v JOIN ({segmented}) s ON s.token_id = v.token_id WHERE v.kind IN ('w', 'pc')),
     m AS (SELECT a.n AS first_pos, b.n AS last_pos, a.file_id, a.speaker_id
           FROM t a JOIN range(1, 7) w(d) ON a.pos = 'AUX'
           JOIN t b ON b.n = a.n + w.d AND b.pos = 'VERB' AND b.transcript_id = a.transcript_id AND b.utt_no = a.utt_no)
SELECT m.first_pos, m.last_pos, m.file_id, 'spk_' || CAST(m.speaker_id AS VARCHAR) AS who,
       string_agg(t.word, ' ' ORDER BY t.n) AS hit
FROM m CROSS JOIN range(0, 7) w(d) JOIN t ON t.n = m.first_pos + w.d AND t.n <= m.last_pos
GROUP BY ALL
