SELECT speaker_id, 'spk_' || CAST(speaker_id AS VARCHAR) AS speaker_ref, 'Informant ' || coalesce(code, 'None') AS name,
       CASE WHEN is_female THEN 'female' WHEN NOT is_female THEN 'male' ELSE 'not provided' END AS sex,
       nullif(age_group, '') AS age, CAST(NULL AS VARCHAR) AS note
FROM ({speaker_details}) d
