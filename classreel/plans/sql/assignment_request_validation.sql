-- uses: request_bodies
WITH typed AS (
    SELECT seq, texts['class_name'] AS class_name, texts['prof_email'] AS prof_email, texts['subject'] AS subject,
           texts['video_id'] AS video_id,
           if(NOT list_contains(json_keys(fields), 'date'), '2026-01-06', texts['date']) AS date_text, fields
    FROM request_bodies WHERE route = 'assign_video'
),
targets AS (SELECT class_name, min(class_id) AS target FROM classrooms GROUP BY class_name)
SELECT typed.* EXCLUDE (fields),
       CASE WHEN fields IS NULL THEN 500
            WHEN (class_name <> '' AND video_id <> '' AND prof_email <> '') IS NOT TRUE THEN 400
            WHEN target IS NULL THEN 404
            ELSE 200 END AS status,
       CASE status WHEN 500 THEN 'malformed' WHEN 400 THEN 'Dati mancanti' WHEN 404 THEN 'Classe non trovata' END
           AS error,
       if(status = 200, target, NULL) AS class_id
FROM typed LEFT JOIN targets USING (class_name)
