SELECT transcript_id, 'tokens' AS metric, count(*) AS n FROM ({timed}) t GROUP BY transcript_id
UNION ALL
SELECT t.transcript_id, 'tag_groups' AS metric, count(a.token_id) AS n
FROM ({timed}) t LEFT JOIN ({token_tag_arrays}) a ON a.token_id = t.token_id GROUP BY t.transcript_id
UNION ALL
SELECT transcript_id, 'speakers' AS metric, CAST(len(speaker_ids) AS BIGINT) AS n FROM ({transcript_speakers}) s
UNION ALL
SELECT NULL AS transcript_id, 'vocabulary' AS metric, count(*) AS n FROM ({tag_vocabulary}) v
