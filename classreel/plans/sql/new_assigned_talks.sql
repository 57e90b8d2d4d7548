-- The requested pairs of class and talk that are not stored yet, with their first request.
-- uses: request_bodies
SELECT class_id, texts['talk_id'] AS talk_id, min(seq) AS first_seq
FROM request_bodies JOIN classrooms USING (class_id)
WHERE route = 'assign_talk' AND talk_id IS NOT NULL AND list_contains(assigned_talks, talk_id) IS NOT TRUE
GROUP BY ALL
