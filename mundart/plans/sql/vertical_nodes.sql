SELECT token_id, transcript_id, kind,
       CASE WHEN kind <> 'pause' THEN replace(replace(replace(stripped, chr(9), ' '), chr(13), ' '), chr(10), ' ')
       END AS word,
       CASE WHEN kind = 'pause' THEN NULL WHEN kind = 'pc' THEN '-'
            WHEN lemma IS NULL OR lemma = ' ' THEN '-' ELSE lemma END AS lemma,
       CASE WHEN kind = 'pause' THEN NULL WHEN kind = 'pc' THEN '-' ELSE coalesce(type, '-') END AS pos,
       duration
FROM (SELECT a.*, regexp_replace(a.text, '^{ws}+|{ws}+$', '', 'g') AS stripped
      FROM ({token_attributes}) a WHERE a.token_id IN (SELECT token_id FROM ({timed}) t)) n
WHERE kind = 'pause' OR (kind IN ('w', 'pc') AND stripped <> '')
