SELECT md5(feats) AS chain_id, feats, CAST(min(n_tags) AS INTEGER) AS n_tags, count(*) AS n_uses
FROM (SELECT x.annotation_id, x.layer_id,
             string_agg('#' || g.tag_name, ' ' ORDER BY x.tag_seq NULLS LAST, x.tag_id) AS feats, count(*) AS n_tags
      FROM annotation_tags x JOIN tags g ON g.tag_id = x.tag_id
      GROUP BY x.annotation_id, x.layer_id) c
GROUP BY feats
