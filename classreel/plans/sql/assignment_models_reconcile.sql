-- uses: assignment_entries
WITH mentions AS (
    SELECT class_id, unnest(assigned_talks) AS id, generate_subscripts(assigned_talks, 1) AS set_pos FROM classrooms
    UNION ALL BY NAME SELECT class_id, video_id AS id, entry_pos FROM assignment_entries
),
ids AS (
    SELECT class_id, id, min(set_pos) AS in_set, min(entry_pos) AS in_list FROM mentions WHERE id <> '' GROUP BY ALL
)
SELECT class_id, count(in_set + in_list) AS in_both, count(in_list) - in_both AS list_only,
       count(in_set) - in_both AS set_only,
       coalesce(list(id ORDER BY in_set, in_list) FILTER (id IS NOT NULL), []) AS merged_talks
FROM classrooms LEFT JOIN ids USING (class_id)
GROUP BY class_id
