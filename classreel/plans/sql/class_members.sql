-- The distinct students of each class.
SELECT DISTINCT class_id, student_id FROM classrooms, unnest(students) listed(student_id) WHERE student_id <> ''
