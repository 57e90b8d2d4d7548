-- One row per stored assignment.
SELECT class_id, generate_subscripts(assignments, 1)::INT AS entry_pos, unnest(assignments, recursive := true)
FROM classrooms
