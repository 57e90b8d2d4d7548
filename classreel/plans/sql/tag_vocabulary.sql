WITH used AS (
    SELECT tag, count(DISTINCT id) AS talk_count, lower(trim(tag, ' ')) AS plain_tag
    FROM talk_tags WHERE tag IS NOT NULL GROUP BY tag
),
owners AS (SELECT tag, list(DISTINCT subject ORDER BY subject) AS owned_by FROM taxonomy GROUP BY tag)
SELECT tag, talk_count, coalesce(owned_by, []) AS subjects, plain_tag,
       count(*) OVER (PARTITION BY plain_tag) AS spellings,
       owned_by IS NULL AND plain_tag IN (SELECT tag FROM taxonomy) AS is_near_miss
FROM used LEFT JOIN owners USING (tag)
