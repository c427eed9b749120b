SELECT k.transcript_id, 'token' AS item, k.token_id AS item_id, '#' || s.time_id AS start_ref, '#' || e.time_id AS end_ref
FROM ({timed}) k
LEFT JOIN ({timeline}) s ON s.transcript_id = k.transcript_id AND s.time_us = k.start_us
LEFT JOIN ({timeline}) e ON e.transcript_id = k.transcript_id AND e.time_us = k.end_us
UNION ALL
SELECT u.transcript_id, 'utterance' AS item, CAST(u.utt_no AS BIGINT) AS item_id, '#' || s.time_id AS start_ref,
       '#' || e.time_id AS end_ref
FROM ({utterances}) u
LEFT JOIN ({timeline}) s ON s.transcript_id = u.transcript_id AND s.time_us = u.start_us
LEFT JOIN ({timeline}) e ON e.transcript_id = u.transcript_id AND e.time_us = u.end_us
