-- uses: request_bodies
WITH rosters AS (
    SELECT class_id, fields ->> 'name' AS class_name, fields
    FROM request_bodies
    WHERE route = 'replace_class' AND class_id IS NOT NULL
      AND json_type(fields -> 'name') = 'VARCHAR' AND class_name <> ''
    QUALIFY seq = max(seq) OVER (PARTITION BY class_name)
)
SELECT *, false AS is_new FROM classrooms ANTI JOIN rosters USING (class_name)
UNION ALL
SELECT class_id, class_name,
       if(json_type(fields -> 'students') = 'ARRAY', fields ->> '$.students[*]', NULL),
       if(json_type(fields -> 'assignments') = 'ARRAY',
          [if(json_type(entry) = 'OBJECT',
              {prof_email: entry ->> 'prof_email', subject: entry ->> 'subject',
               video_id: entry ->> 'video_id', date_text: entry ->> 'date'}, NULL)
           FOR entry IN json_extract(fields, '$.assignments[*]')],
          NULL),
       NULL, NULL, true
FROM rosters
