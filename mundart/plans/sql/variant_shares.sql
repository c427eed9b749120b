WITH x AS (SELECT DISTINCT annotation_id, tag_id FROM annotation_tags
           WHERE tag_id IN (SELECT tag_id FROM tags) AND layer_id IN (SELECT layer_id FROM tag_layers)),
     shown AS (SELECT f.annotation_id, f.tag_id AS feature_id, v.tag_id AS variant_id
               FROM ({allowed_children}) p JOIN x f ON f.tag_id = p.parent_id
               JOIN x v ON v.tag_id = p.child_id AND v.annotation_id = f.annotation_id),
     target AS (SELECT annotation_id, token_id FROM annotations
                UNION SELECT a.annotation_id, m.token_id
                FROM annotations a JOIN ({tokenset_members}) m ON m.tokenset_id = a.tokenset_id),
     g AS (SELECT DISTINCT t.annotation_id, us.sex, us.age
           FROM target t JOIN ({segmented}) s ON s.token_id = t.token_id
           JOIN ({utterance_speakers}) us ON us.transcript_id = s.transcript_id AND us.utt_no = s.utt_no),
     v AS (SELECT feature_id, variant_id, sex, age, count(DISTINCT g.annotation_id) AS n_uses
           FROM shown JOIN g ON g.annotation_id = shown.annotation_id GROUP BY feature_id, variant_id, sex, age),
     f AS (SELECT feature_id, sex, age, count(DISTINCT g.annotation_id) AS n_feature
           FROM shown JOIN g ON g.annotation_id = shown.annotation_id GROUP BY feature_id, sex, age)
SELECT v.feature_id, v.variant_id, v.sex, v.age, v.n_uses, f.n_feature, v.n_uses / f.n_feature AS share
FROM v JOIN f ON f.feature_id = v.feature_id AND f.sex = v.sex AND f.age = v.age
