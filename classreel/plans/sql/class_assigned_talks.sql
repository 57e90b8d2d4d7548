SELECT seq, arg AS class_id, if(classrooms.class_id IS NULL, 404, 200) AS status,
       if(status = 200, coalesce(assigned_talks, []), NULL) AS assigned_talks
FROM read_requests LEFT JOIN classrooms ON classrooms.class_id = arg
WHERE route = 'class_talks'
