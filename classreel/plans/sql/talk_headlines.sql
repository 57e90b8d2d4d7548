-- The talks row that each document is built from.
SELECT id AS talk_id, slug, speakers, title, url
FROM talks
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY slug, speakers, title, url) = 1
