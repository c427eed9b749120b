WITH l AS (SELECT x.file_id, lower(x.word) AS lc, x.lemma, x.tagset, x.feats, us.sex, us.age
           FROM ({vertical_token_lines}) x
           JOIN ({segmented}) s ON s.token_id = x.token_id
           JOIN ({utterance_speakers}) us ON us.transcript_id = s.transcript_id AND us.utt_no = s.utt_no)
SELECT attribute, value, sex, age, count(*) AS freq, count(DISTINCT file_id) AS n_files
FROM (SELECT file_id, sex, age, 'lc' AS attribute, lc AS value FROM l
      UNION ALL SELECT file_id, sex, age, 'lemma', lemma FROM l
      UNION ALL SELECT file_id, sex, age, 'tagset', tagset FROM l
      UNION ALL SELECT file_id, sex, age, 'feats', feats FROM l) u
GROUP BY attribute, value, sex, age
