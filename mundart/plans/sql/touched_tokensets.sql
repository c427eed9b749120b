SELECT DISTINCT t.transcript_id, m.tokenset_id
FROM set_members m JOIN ({timed}) t ON t.token_id = m.token_id
WHERE m.tokenset_id IN (SELECT tokenset_id FROM tokensets)
