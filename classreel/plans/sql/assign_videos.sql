-- uses: assignment_request_validation
WITH incoming AS (
    SELECT class_id, list(struct_pack(prof_email, subject, video_id, date_text) ORDER BY seq) AS entries
    FROM assignment_request_validation WHERE status = 200 GROUP BY class_id
)
SELECT class_id, class_name, if(entries IS NULL, assignments, list_concat(assignments, entries)) AS assignments,
       coalesce(len(entries), 0) AS appended
FROM classrooms LEFT JOIN incoming USING (class_id)
