-- uses: subject_members, talk_headlines
SELECT subject, talk_id, coalesce(title, 'Sconosciuto') AS title, count(*) OVER (PARTITION BY subject) AS subject_talks
FROM subject_members JOIN talk_headlines USING (talk_id)
