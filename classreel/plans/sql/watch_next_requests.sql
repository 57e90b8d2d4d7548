-- uses: watch_next
WITH lists AS (
    SELECT source_id, list(struct_pack(id, title := coalesce(title, ''), image, subjects) ORDER BY rank) AS shown
    FROM watch_next GROUP BY source_id
)
SELECT seq, arg AS talk_id,
       CASE WHEN coalesce(arg, '') = '' THEN 400 WHEN talk_ids.talk_id IS NULL THEN 404 ELSE 200 END AS status,
       CASE status WHEN 400 THEN 'ID mancante' WHEN 404 THEN 'Talk non trovato' END AS error,
       CASE status WHEN 200 THEN coalesce(shown, []) END AS cards
FROM read_requests LEFT JOIN talk_ids ON talk_ids.talk_id = arg LEFT JOIN lists ON source_id = arg
WHERE route = 'watch_next'
