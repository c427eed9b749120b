SELECT speaker_id AS from_speaker_id, next_speaker AS to_speaker_id, count(*) AS n_transitions,
       count(DISTINCT transcript_id) AS n_transcripts, count(*) FILTER (WHERE next_start - end_us < 0) AS n_overlaps,
       avg(next_start - end_us) AS mean_gap_us, min(next_start - end_us) AS min_gap_us,
       max(next_start - end_us) AS max_gap_us
FROM (SELECT transcript_id, speaker_id, end_us,
             lead(speaker_id) OVER (PARTITION BY transcript_id ORDER BY utt_no) AS next_speaker,
             lead(start_us) OVER (PARTITION BY transcript_id ORDER BY utt_no) AS next_start,
             lead(utt_no) OVER (PARTITION BY transcript_id ORDER BY utt_no) AS next_utt
      FROM ({utterances}) u) p
WHERE next_utt IS NOT NULL
GROUP BY speaker_id, next_speaker
