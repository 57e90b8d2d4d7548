SELECT class_id, class_name, coalesce(students, []) AS students, coalesce(assignments, []) AS assignments,
       coalesce(assigned_talks, []) AS assigned_talks, created_at
FROM classrooms
