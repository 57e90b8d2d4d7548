-- uses: class_videos, subject_members
WITH covered AS (SELECT class_id, talk_id, subject FROM class_videos JOIN subject_members ON talk_id = video_id),
totals AS (SELECT class_id, count(DISTINCT talk_id) AS talks FROM covered GROUP BY class_id),
grid AS (
    SELECT class_id, unnest((SELECT list(DISTINCT subject) FROM taxonomy)) AS subject FROM classrooms
    UNION SELECT class_id, 'Interdisciplinare' FROM classrooms
)
SELECT class_id, subject, count(talk_id) AS talk_count, count(talk_id) / talks AS share
FROM grid LEFT JOIN covered USING (class_id, subject) LEFT JOIN totals USING (class_id)
GROUP BY class_id, subject, talks
