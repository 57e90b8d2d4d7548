-- uses: latest_assignments, talk_pages
WITH shown AS (
    SELECT talk_id AS video_id, coalesce(title, 'Talk #' || talk_id) AS title,
           coalesce(description, 'Descrizione non disponibile') AS description,
           coalesce(duration, 'Sconosciuta') AS duration, subjects
    FROM talk_pages
)
SELECT class_id, video_id, list_pos, prof_email, subjects IS NOT NULL AS is_found, title, description, duration,
       subjects
FROM latest_assignments LEFT JOIN shown USING (video_id)
