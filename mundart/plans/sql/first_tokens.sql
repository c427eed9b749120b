SELECT token_id, transcript_id, fetch_rank FROM (
  SELECT token_id, transcript_id, CAST(row_number() OVER (PARTITION BY transcript_id
         ORDER BY start_us NULLS LAST, end_us NULLS LAST, token_id) AS INTEGER) AS fetch_rank FROM ({timed}) t) r
WHERE fetch_rank <= 1000
