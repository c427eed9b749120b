SELECT token_id,
       CASE WHEN starts_with(t, '((') AND ends_with(t, '))') AND contains(substr(t, 3, length(t) - 4), 's') THEN 'pause'
            WHEN starts_with(t, '((') AND ends_with(t, '))') THEN 'incident'
            WHEN t = '(?)' THEN 'unclear'
            WHEN pos = 'PUNCT' THEN 'pc'
            ELSE 'w' END AS kind
FROM (SELECT token_id, pos, coalesce(nullif(text_in_ortho, ''), nullif(ortho, ''), '') AS t FROM tokens) s
