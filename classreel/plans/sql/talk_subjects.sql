-- uses: talk_ids
WITH places AS (SELECT subject, min(subject_ord) AS place FROM taxonomy GROUP BY subject),
owned AS (SELECT DISTINCT id, subject, place FROM talk_tags JOIN taxonomy USING (tag) JOIN places USING (subject)),
listed AS (SELECT id AS talk_id, list(subject ORDER BY place, subject) AS found FROM owned GROUP BY id)
SELECT talk_id, coalesce(found, ['Interdisciplinare']) AS subjects, found IS NULL AS is_fallback
FROM talk_ids LEFT JOIN listed USING (talk_id)
