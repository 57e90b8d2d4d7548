-- The distinct videos assigned to each class.
-- uses: assignment_entries
SELECT DISTINCT class_id, video_id FROM assignment_entries WHERE video_id <> ''
