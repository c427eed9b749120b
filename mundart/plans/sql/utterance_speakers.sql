SELECT u.transcript_id, u.utt_no, 'spk_' || CAST(u.speaker_id AS VARCHAR) AS who,
       coalesce(l.sex, 'UNK') AS sex, coalesce(l.age, 'UNK') AS age, coalesce(l.name, 'UNK') AS name
FROM ({utterances}) u LEFT JOIN ({labels}) l ON l.speaker_id = u.speaker_id
