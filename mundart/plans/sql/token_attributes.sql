SELECT token_id, transcript_id, kind,
       CASE WHEN kind IN ('w', 'pc') THEN 't' || CAST(token_id AS VARCHAR) END AS xml_id,
       CASE WHEN kind = 'w' THEN regexp_replace(t, '^{ws}+|{ws}+$', '', 'g') WHEN kind = 'pc' THEN t END AS text,
       CASE WHEN kind = 'w' THEN nullif(lemma, '') END AS lemma,
       CASE WHEN kind = 'w' THEN nullif(pos, '') END AS type,
       CASE WHEN kind = 'pause' THEN substr(t, 3, length(t) - 4) END AS duration,
       CASE WHEN kind = 'incident' THEN substr(t, 3, length(t) - 4) END AS description
FROM (SELECT tk.token_id, tk.transcript_id, tk.lemma, tk.pos, k.kind,
             coalesce(nullif(tk.text_in_ortho, ''), nullif(tk.ortho, ''), '') AS t
      FROM tokens tk JOIN ({classify_tokens}) k ON k.token_id = tk.token_id) s
