SELECT s.speaker_id,
       coalesce(nullif(replace(regexp_replace(sex, '^{ws}+|{ws}+$', '', 'g'), chr(9), ' '), ''), 'UNK') AS sex,
       coalesce(nullif(replace(regexp_replace(age, '^{ws}+|{ws}+$', '', 'g'), chr(9), ' '), ''), 'UNK') AS age,
       coalesce(nullif(replace(regexp_replace(name, '^{ws}+|{ws}+$', '', 'g'), chr(9), ' '), ''), 'UNK') AS name
FROM ({speaker_profiles}) s
