WITH u AS (SELECT transcript_id, utt_no, speaker_id, start_us, end_us FROM ({utterances}) x WHERE end_us > start_us)
SELECT a.transcript_id, a.utt_no AS utt_a, b.utt_no AS utt_b, a.speaker_id AS speaker_a, b.speaker_id AS speaker_b,
       greatest(a.start_us, b.start_us) AS start_us,
       least(a.end_us, b.end_us) - greatest(a.start_us, b.start_us) AS overlap_us
FROM u a JOIN u b ON a.transcript_id = b.transcript_id AND a.utt_no < b.utt_no
WHERE a.speaker_id IS DISTINCT FROM b.speaker_id AND a.start_us < b.end_us AND b.start_us < a.end_us
