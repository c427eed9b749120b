SELECT 'transcript_' || CAST(transcript_id AS VARCHAR) || '.vtt' AS file_id,
       CAST(row_number() OVER (PARTITION BY transcript_id ORDER BY start_ms, utt_no) - 1 AS INTEGER) AS cue_no,
       start_ms, end_ms, regexp_replace(name, '{ws}+', ' ', 'g') AS name, regexp_replace(text, '{ws}+', ' ', 'g') AS text
FROM (SELECT *, CAST(floor(start_us / 1000) AS BIGINT) AS start_ms, CAST(floor(end_us / 1000) AS BIGINT) AS end_ms
      FROM ({who_said_what}) s) t
WHERE text <> '' AND start_ms >= 0 AND end_ms > start_ms
