SELECT text_in_ortho AS standard, ortho AS dialect, count(*) AS n_tokens, count(DISTINCT speaker_id) AS n_speakers
FROM ({timed}) t WHERE length(text_in_ortho) > 0 AND length(ortho) > 0
GROUP BY text_in_ortho, ortho
