-- uses: new_assigned_talks
WITH incoming AS (SELECT class_id, list(talk_id ORDER BY first_seq) AS ids FROM new_assigned_talks GROUP BY class_id)
SELECT class_id, coalesce(assigned_talks, []) || coalesce(ids, []) AS assigned_talks, coalesce(len(ids), 0) AS added
FROM classrooms LEFT JOIN incoming USING (class_id)
