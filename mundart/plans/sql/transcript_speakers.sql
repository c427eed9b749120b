SELECT transcript_id,
       coalesce(list_sort(list_distinct(list(speaker_id) FILTER (WHERE speaker_id IS NOT NULL))), []::BIGINT[])
           AS speaker_ids,
       bool_or(speaker_id IS NULL) AS has_null_speaker
FROM ({timed}) t GROUP BY transcript_id
