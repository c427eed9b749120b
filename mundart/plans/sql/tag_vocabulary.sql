SELECT DISTINCT lower(name) AS tag_key FROM ({tag_occurrence_ids}) o WHERE lower(name) <> ''
