WITH l AS (SELECT us.age, v.lemma
           FROM ({vertical_nodes}) v
           JOIN ({segmented}) s ON s.token_id = v.token_id
           JOIN ({utterance_speakers}) us ON us.transcript_id = s.transcript_id AND us.utt_no = s.utt_no
           WHERE v.kind IN ('w', 'pc')),
     c AS (SELECT age, lemma, count(*) AS freq FROM l GROUP BY age, lemma),
     r AS (SELECT age, lemma, freq, (SELECT count(*) FROM l WHERE l.lemma = c.lemma) - freq AS rest_freq,
                  (SELECT count(*) FROM l WHERE l.age = c.age) AS size, (SELECT count(*) FROM l) AS total FROM c),
     p AS (SELECT *, freq * 1000000 / size AS per_million,
                  CASE WHEN total > size THEN rest_freq * 1000000 / (total - size) ELSE 0 END AS rest_per_million FROM r)
SELECT age, lemma, freq, rest_freq, per_million, rest_per_million, (per_million + 1) / (rest_per_million + 1) AS score
FROM p
