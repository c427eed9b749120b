SELECT a.transcript_id, a.item, a.item_id,
       coalesce(s.absolute, CASE WHEN a.item = 'token' THEN '-' ELSE coalesce(replace(a.start_ref, '#', ''), '') END)
           AS start,
       coalesce(e.absolute, CASE WHEN a.item = 'token' THEN '-' ELSE coalesce(replace(a.end_ref, '#', ''), '') END)
           AS "end"
FROM ({anchor_times}) a
LEFT JOIN ({timeline}) s ON s.transcript_id = a.transcript_id AND s.time_id = replace(a.start_ref, '#', '')
LEFT JOIN ({timeline}) e ON e.transcript_id = a.transcript_id AND e.time_id = replace(a.end_ref, '#', '')
