-- uses: assignment_entries
SELECT class_id, class_name, count(nullif(video_id, '')) AS entries, count(DISTINCT nullif(video_id, '')) AS videos
FROM classrooms LEFT JOIN assignment_entries USING (class_id)
GROUP BY ALL
