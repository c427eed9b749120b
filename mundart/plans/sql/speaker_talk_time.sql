SELECT u.speaker_id, coalesce(l.sex, 'UNK') AS sex, coalesce(l.age, 'UNK') AS age, coalesce(l.name, 'UNK') AS name,
       count(*) AS n_utterances, sum(u.n_tokens) AS n_tokens, count(DISTINCT u.transcript_id) AS n_transcripts,
       coalesce(sum(CASE WHEN u.end_us >= u.start_us THEN u.end_us - u.start_us END), 0) AS talk_us,
       count(*) FILTER (WHERE u.start_us IS NULL OR u.end_us IS NULL OR u.end_us < u.start_us) AS n_untimed
FROM ({utterances}) u LEFT JOIN ({labels}) l ON l.speaker_id = u.speaker_id
GROUP BY u.speaker_id, l.sex, l.age, l.name
