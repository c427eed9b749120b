SELECT DISTINCT transcript_id, time_us FROM (
  SELECT transcript_id, start_us AS time_us FROM ({timed}) a UNION ALL SELECT transcript_id, end_us FROM ({timed}) b) t
WHERE time_us IS NOT NULL
