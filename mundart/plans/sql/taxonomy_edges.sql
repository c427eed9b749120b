SELECT parent_pos, CAST(i - 1 AS INTEGER) AS child_ord, CAST(runs[i] AS BIGINT) AS child_id
FROM (SELECT catalog_pos AS parent_pos, runs, generate_subscripts(runs, 1) AS i
      FROM (SELECT catalog_pos, regexp_extract_all(coalesce(children_ids, ''), '[0-9]+') AS runs FROM tag_catalog) c) e
