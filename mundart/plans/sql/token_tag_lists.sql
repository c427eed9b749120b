SELECT token_id,
       list({'tag_name': tag_name, 'tag_seqs': tag_seqs, 'tag_ids': tag_ids, 'generations': generations}
            ORDER BY tag_seqs[1] NULLS LAST, tag_name) AS tags,
       CAST(count(*) AS INTEGER) AS n_groups
FROM ({token_tag_arrays}) a GROUP BY token_id
