-- uses: search_texts, subject_members, talk_headlines
WITH found AS (
    SELECT search_text, kind, talk_id FROM search_texts LEFT JOIN talk_ids ON talk_id = search_text WHERE kind = 'id'
    UNION ALL
    SELECT search_text, kind, talk_id FROM search_texts LEFT JOIN subject_members ON subject = search_text
    WHERE kind = 'subject'
)
SELECT search_text, kind,
       CASE WHEN talk_id IS NOT NULL THEN 'hit' WHEN kind = 'id' THEN 'not_found' ELSE 'empty' END AS outcome,
       talk_id,
       if(talk_id IS NULL, NULL, coalesce(title, if(kind = 'id', 'Talk Sconosciuto', 'Sconosciuto'))) AS title
FROM found LEFT JOIN talk_headlines USING (talk_id)
