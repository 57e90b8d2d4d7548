-- The talks that exist.
SELECT DISTINCT id AS talk_id FROM talks WHERE id IS NOT NULL
