SELECT t.token_id, t.transcript_id, t.speaker_id, t.start_us, t.end_us, coalesce(l.tags, []) AS tags,
       coalesce(s.tokenset_ids, []::BIGINT[]) AS tokenset_ids
FROM ({timed}) t
LEFT JOIN ({token_tag_lists}) l ON l.token_id = t.token_id
LEFT JOIN ({token_tokensets}) s ON s.token_id = t.token_id
