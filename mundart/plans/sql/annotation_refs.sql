SELECT w.token_id, w.transcript_id,
       nullif(concat_ws(' ',
                        CASE WHEN f.owner_id IS NOT NULL THEN '#fs_' || CAST(w.token_id AS VARCHAR) || '_ann' END,
                        nullif(array_to_string(list_transform(coalesce(s.tokenset_ids, []::BIGINT[]),
                                                              lambda x: '#fs_tokenset_' || CAST(x AS VARCHAR)), ' '), '')),
              '') AS ana
FROM (SELECT t.token_id, t.transcript_id FROM ({timed}) t JOIN ({classify_tokens}) k ON k.token_id = t.token_id
      WHERE k.kind = 'w') w
LEFT JOIN (SELECT DISTINCT owner_id FROM ({valid_tags}) v WHERE scope = 'token') f ON f.owner_id = w.token_id
LEFT JOIN ({token_tokensets}) s ON s.token_id = w.token_id
