SELECT 'token' AS scope, a.token_id AS owner_id, a.tag_name FROM ({token_tag_arrays}) a
JOIN ({classify_tokens}) k ON k.token_id = a.token_id
WHERE k.kind = 'w' AND a.tag_name <> '' AND lower(a.tag_name) NOT IN (SELECT tag_key FROM ({tag_vocabulary}) v)
UNION ALL
SELECT 'tokenset' AS scope, tokenset_id AS owner_id, name AS tag_name
FROM (SELECT tokenset_id, unnest(tag_names) AS name FROM ({tokenset_definitions}) d) s
WHERE name <> '' AND lower(name) NOT IN (SELECT tag_key FROM ({tag_vocabulary}) v)
