WITH l AS (SELECT file_id, word, lower(word) AS lc, lemma, pos, tagset, feats FROM ({vertical_token_lines}) x)
SELECT attribute, value, count(*) AS freq, count(DISTINCT file_id) AS n_files
FROM (SELECT file_id, 'word' AS attribute, word AS value FROM l
      UNION ALL SELECT file_id, 'lc', lc FROM l
      UNION ALL SELECT file_id, 'lemma', lemma FROM l
      UNION ALL SELECT file_id, 'pos', pos FROM l
      UNION ALL SELECT file_id, 'tagset', tagset FROM l
      UNION ALL SELECT file_id, 'feats', feats FROM l) u
GROUP BY attribute, value
