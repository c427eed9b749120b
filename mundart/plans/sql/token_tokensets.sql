SELECT token_id, list_sort(list_distinct(list(tokenset_id))) AS tokenset_ids
FROM ({tokenset_tag_links}) l GROUP BY token_id
