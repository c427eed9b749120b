SELECT DISTINCT tokenset_id, token_id FROM (
  SELECT s.tokenset_id, m.token_id
  FROM tokensets s JOIN set_members m ON m.tokenset_id = s.tokenset_id
  WHERE s.first_token_id IS NULL AND s.last_token_id IS NULL AND m.token_id IN (SELECT token_id FROM tokens)
  UNION ALL
  SELECT s.tokenset_id, p.token_id
  FROM tokensets s
  JOIN ({ordered}) a ON a.token_id = s.first_token_id
  JOIN ({ordered}) b ON b.token_id = s.last_token_id
  JOIN ({ordered}) p ON p.transcript_id = a.transcript_id
   AND p.token_pos BETWEEN least(a.token_pos, b.token_pos) AND greatest(a.token_pos, b.token_pos)
  WHERE a.transcript_id = b.transcript_id
) x
