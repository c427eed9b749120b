SELECT *, CAST(sum(change) OVER (PARTITION BY transcript_id ORDER BY token_pos ROWS UNBOUNDED PRECEDING) - 1
              AS INTEGER) AS utt_no
FROM (SELECT *, CASE WHEN token_pos = 0 OR speaker_id IS DISTINCT FROM
                          lag(speaker_id) OVER (PARTITION BY transcript_id ORDER BY token_pos) THEN 1 ELSE 0 END AS change
      FROM ({ordered}) ordered) flagged
