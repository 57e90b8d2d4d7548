SELECT seq, arg AS class_id, if(classrooms.class_id IS NULL, 404, 200) AS status, class_name,
       if(status = 200, coalesce([entry.video_id FOR entry IN assignments IF entry.video_id <> ''], []), NULL)
           AS video_ids
FROM read_requests LEFT JOIN classrooms ON classrooms.class_id = arg
WHERE route = 'class_videos'
