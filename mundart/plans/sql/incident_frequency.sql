SELECT n.description, coalesce(l.sex, 'UNK') AS sex, coalesce(l.age, 'UNK') AS age, count(*) AS freq,
       count(DISTINCT n.transcript_id) AS n_transcripts
FROM (SELECT a.transcript_id, a.description, t.speaker_id
      FROM ({token_attributes}) a JOIN ({timed}) t ON t.token_id = a.token_id WHERE a.kind = 'incident') n
LEFT JOIN ({labels}) l ON l.speaker_id = n.speaker_id
GROUP BY n.description, coalesce(l.sex, 'UNK'), coalesce(l.age, 'UNK')
