-- uses: assignment_entries
WITH spans AS (
    SELECT class_id, video_id, min(entry_pos) AS first_pos, max(entry_pos) AS entry_pos
    FROM assignment_entries WHERE video_id <> '' GROUP BY class_id, video_id
)
SELECT class_id, video_id, row_number() OVER (PARTITION BY class_id ORDER BY first_pos)::INT AS list_pos,
       coalesce(prof_email, 'Sconosciuto') AS prof_email, coalesce(date_text, '') AS date_text
FROM spans JOIN assignment_entries USING (class_id, video_id, entry_pos)
