WITH w AS (SELECT d.place_id, t.text_in_ortho AS standard, t.ortho, count(*) AS n
           FROM ({timed}) t JOIN ({classify_tokens}) k ON k.token_id = t.token_id AND k.kind = 'w'
           JOIN ({speaker_details}) d ON d.speaker_id = t.speaker_id
           WHERE t.ortho <> '' AND t.text_in_ortho <> '' AND d.place_id IS NOT NULL
           GROUP BY d.place_id, t.text_in_ortho, t.ortho),
     f AS (SELECT place_id, standard, ortho FROM w
           QUALIFY row_number() OVER (PARTITION BY place_id, standard ORDER BY n DESC, ortho) = 1)
SELECT a.place_id AS place_a, b.place_id AS place_b, count(*) AS n_common,
       count(*) FILTER (a.ortho = b.ortho) AS n_same, count(*) FILTER (a.ortho = b.ortho) / count(*) AS similarity
FROM f a JOIN f b ON a.standard = b.standard AND a.place_id < b.place_id
GROUP BY a.place_id, b.place_id
