-- uses: request_bodies, talk_ids
WITH judged AS (
    SELECT seq, texts['id'] AS id, rating,
           CASE WHEN fields IS NULL THEN (500, 'malformed')
                WHEN coalesce(id, '') = '' OR (fields ->> 'rating') IS NULL THEN (400, 'Dati mancanti (id o rating)')
                WHEN rating IS NULL THEN (500, 'not a number')
                WHEN rating < 1 OR rating > 10 THEN (400, 'Il voto deve essere compreso tra 1 e 10')
                WHEN talk_id IS NULL THEN (404, 'Talk non trovato')
                ELSE (200, NULL) END AS verdict
    FROM request_bodies LEFT JOIN talk_ids ON talk_id = texts['id']
    WHERE route = 'submit_rating'
)
SELECT seq, id AS talk_id, rating, verdict[1] AS status, verdict[2] AS error FROM judged
