-- uses: valid_votes, class_members
WITH strangers AS (
    SELECT student_id, count(*) AS total_votes
    FROM valid_votes ANTI JOIN class_members USING (student_id)
    WHERE student_id <> ''
    GROUP BY student_id
)
SELECT strangers.student_id, total_votes, min(listed.student_id) AS listed_as, count(DISTINCT class_id) AS class_count
FROM strangers
LEFT JOIN class_members listed ON lower(trim(listed.student_id, ' ')) = lower(trim(strangers.student_id, ' '))
GROUP BY ALL
