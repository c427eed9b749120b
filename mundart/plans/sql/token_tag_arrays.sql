SELECT token_id, tag_name,
       list(tag_seq ORDER BY tag_seq NULLS LAST, tag_id, generation) AS tag_seqs,
       list(tag_id ORDER BY tag_seq NULLS LAST, tag_id, generation) AS tag_ids,
       list(tag_name ORDER BY tag_seq NULLS LAST, tag_id, generation) AS tag_names,
       list(generation ORDER BY tag_seq NULLS LAST, tag_id, generation) AS generations
FROM ({token_tag_links}) l GROUP BY token_id, tag_name
