-- uses: tag_sets, subject_members
WITH carried AS (SELECT * FROM tag_sets JOIN subject_members USING (talk_id) ANTI JOIN taxonomy USING (tag)),
reach AS (
    SELECT tag, count(DISTINCT talk_id) FILTER (is_fallback) AS fallback_talks,
           count(DISTINCT talk_id) FILTER (NOT is_fallback) AS classified_talks
    FROM carried GROUP BY tag
),
best AS (
    SELECT tag, subject, count(*) AS talks FROM carried WHERE NOT is_fallback GROUP BY tag, subject
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY count(*) DESC, subject) = 1
)
SELECT tag, fallback_talks, classified_talks, subject, coalesce(talks, 0) AS supporting_talks,
       talks / classified_talks AS share
FROM reach LEFT JOIN best USING (tag)
