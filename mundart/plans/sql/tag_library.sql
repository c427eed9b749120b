SELECT o.tag_id, arg_min(o.name, o.path) AS name, arg_min(o.label, o.path) AS label,
       arg_min(o.xml_id, o.path) AS first_xml_id, count(*) AS n_occurrences,
       count(DISTINCT x.catalog_pos) AS n_entries
FROM ({tag_occurrence_ids}) o JOIN ({expand_taxonomy}) x ON x.path = o.path
GROUP BY o.tag_id
