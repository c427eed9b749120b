SELECT s.speaker_id, s.code, p.is_female, g.age_group, s.place_id
FROM speakers s
JOIN (SELECT DISTINCT speaker_id FROM ({timed}) t WHERE speaker_id IS NOT NULL) heard ON heard.speaker_id = s.speaker_id
JOIN persons p ON p.person_id = s.person_id
LEFT JOIN speaker_groups g ON g.group_id = s.group_id
