WITH tl AS ({token_tag_links}), sl AS ({tokenset_tag_links}), tm AS ({timed}), voc AS ({tag_vocabulary})
SELECT g.tag_id, g.tag_name,
       (g.tag_name <> '' AND lower(g.tag_name) IN (SELECT tag_key FROM voc)) AS is_valid,
       (SELECT count(*) FROM tl WHERE tl.tag_id = g.tag_id) AS n_token_links,
       (SELECT count(DISTINCT tl.token_id) FROM tl WHERE tl.tag_id = g.tag_id) AS n_tokens,
       (SELECT count(DISTINCT sl.tokenset_id) FROM sl WHERE sl.tag_id = g.tag_id) AS n_tokensets,
       (SELECT count(DISTINCT z.transcript_id) FROM (
           SELECT t.transcript_id FROM tl JOIN tm t ON t.token_id = tl.token_id WHERE tl.tag_id = g.tag_id
           UNION ALL
           SELECT t.transcript_id FROM sl JOIN tm t ON t.token_id = sl.token_id WHERE sl.tag_id = g.tag_id) z)
           AS n_transcripts
FROM tags g
