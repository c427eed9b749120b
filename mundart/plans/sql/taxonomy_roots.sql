SELECT CAST(row_number() OVER (ORDER BY catalog_pos) - 1 AS INTEGER) AS root_no, catalog_pos, tag_id
FROM tag_catalog WHERE tag_gene = 0
