SELECT speaker_id, count(*) AS n_pauses, count(ms) AS n_measured, coalesce(sum(ms), 0) AS total_pause_ms,
       avg(ms) AS mean_pause_ms, max(ms) AS max_pause_ms
FROM (SELECT speaker_id,
             CAST(TRY_CAST(replace(nullif(regexp_extract(substr(t, 3, length(t) - 4),
                                                         '^\s*([0-9]+(?:[,.][0-9]+)?)\s*s\s*$', 1), ''),
                                   ',', '.') AS DECIMAL(18,3)) * 1000 AS BIGINT) AS ms
      FROM (SELECT speaker_id, coalesce(nullif(text_in_ortho, ''), nullif(ortho, ''), '') AS t FROM ({timed}) x) s
      WHERE starts_with(t, '((') AND ends_with(t, '))') AND contains(substr(t, 3, length(t) - 4), 's')) p
GROUP BY speaker_id
