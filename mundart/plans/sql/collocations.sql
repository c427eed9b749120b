WITH t AS (SELECT v.transcript_id, v.lemma,
                  row_number() OVER (PARTITION BY v.transcript_id ORDER BY o.token_pos) AS place
           FROM ({vertical_nodes}) v JOIN ({ordered}) o ON o.token_id = v.token_id WHERE v.kind IN ('w', 'pc')),
     f AS (SELECT lemma, count(*) AS freq FROM t GROUP BY lemma),
     near AS (SELECT least(a.lemma, b.lemma) AS lemma_a, greatest(a.lemma, b.lemma) AS lemma_b
              FROM t a CROSS JOIN range(1, 6) w(d)
              JOIN t b ON b.transcript_id = a.transcript_id AND b.place = a.place + w.d
              WHERE a.lemma <> b.lemma AND a.lemma <> '-' AND b.lemma <> '-')
SELECT lemma_a, lemma_b, n_pairs, fa.freq AS freq_a, fb.freq AS freq_b,
       14 + log2(2 * n_pairs / (fa.freq + fb.freq)) AS log_dice
FROM (SELECT lemma_a, lemma_b, count(*) AS n_pairs FROM near GROUP BY lemma_a, lemma_b) n
JOIN f fa ON fa.lemma = lemma_a JOIN f fb ON fb.lemma = lemma_b
