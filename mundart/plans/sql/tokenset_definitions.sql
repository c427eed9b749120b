SELECT tokenset_id,
       coalesce(list_sort(list_distinct(list(tag_name) FILTER (WHERE tag_name IS NOT NULL AND tag_name <> ''))),
                []::VARCHAR[]) AS tag_names
FROM ({tokenset_tag_links}) l GROUP BY tokenset_id
