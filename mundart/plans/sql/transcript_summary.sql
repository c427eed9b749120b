WITH kinds AS (SELECT t.transcript_id, t.start_us, t.end_us, k.kind
               FROM ({timed}) t JOIN ({classify_tokens}) k ON k.token_id = t.token_id),
     base AS (SELECT transcript_id, count(*) AS n_tokens,
                     count(*) FILTER (WHERE kind = 'w') AS n_words, count(*) FILTER (WHERE kind = 'pc') AS n_pc,
                     count(*) FILTER (WHERE kind = 'pause') AS n_pauses,
                     count(*) FILTER (WHERE kind = 'incident') AS n_incidents,
                     count(*) FILTER (WHERE kind = 'unclear') AS n_unclear,
                     min(start_us) AS first_us, max(end_us) AS last_us
              FROM kinds GROUP BY transcript_id),
     alltok AS (SELECT transcript_id, count(*) AS n_all FROM tokens GROUP BY transcript_id),
     utt AS (SELECT transcript_id, count(*) AS n FROM ({utterances}) u GROUP BY transcript_id),
     wf AS (SELECT transcript_id, count(*) AS n FROM ({token_features}) f GROUP BY transcript_id),
     sf AS (SELECT transcript_id, count(*) AS n FROM ({tokenset_features}) f GROUP BY transcript_id)
SELECT b.transcript_id, b.n_tokens, a.n_all - b.n_tokens AS n_untimed, b.n_words, b.n_pc, b.n_pauses, b.n_incidents,
       b.n_unclear, coalesce(u.n, 0) AS n_utterances, CAST(len(s.speaker_ids) AS BIGINT) AS n_speakers,
       b.first_us, b.last_us, coalesce(wf.n, 0) AS n_word_features, coalesce(sf.n, 0) AS n_set_features
FROM base b JOIN alltok a ON a.transcript_id = b.transcript_id
LEFT JOIN utt u ON u.transcript_id = b.transcript_id
LEFT JOIN ({transcript_speakers}) s ON s.transcript_id = b.transcript_id
LEFT JOIN wf ON wf.transcript_id = b.transcript_id
LEFT JOIN sf ON sf.transcript_id = b.transcript_id
