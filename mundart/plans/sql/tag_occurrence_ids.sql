SELECT x.path, x.tag_id,
       'tag-' || CAST(x.tag_id AS VARCHAR) || '_'
           || CAST(row_number() OVER (PARTITION BY x.tag_id ORDER BY x.path) AS VARCHAR) AS xml_id,
       coalesce(c.tag_abbrev, 'UNKNOWN') AS name, coalesce(c.tag_name, 'Unnamed Tag') AS label
FROM ({expand_taxonomy}) x JOIN tag_catalog c ON c.catalog_pos = x.catalog_pos
