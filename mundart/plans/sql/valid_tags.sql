SELECT 'token' AS scope, token_id AS owner_id, tag_name FROM ({token_tag_arrays}) a
WHERE tag_name <> '' AND lower(tag_name) IN (SELECT tag_key FROM ({tag_vocabulary}) v)
UNION ALL
SELECT 'tokenset' AS scope, tokenset_id AS owner_id, name AS tag_name
FROM (SELECT tokenset_id, unnest(tag_names) AS name FROM ({tokenset_definitions}) d) s
WHERE name <> '' AND lower(name) IN (SELECT tag_key FROM ({tag_vocabulary}) v)
