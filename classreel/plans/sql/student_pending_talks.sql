-- uses: class_videos, class_members, valid_votes
WITH due AS (
    SELECT DISTINCT student_id, video_id,
           EXISTS (SELECT 1 FROM valid_votes vote WHERE vote.student_id = member.student_id AND talk_id = video_id)
               AS is_rated
    FROM class_members member LEFT JOIN class_videos USING (class_id)
)
SELECT student_id, count(video_id) AS assigned, count(*) FILTER (is_rated) AS rated,
       coalesce(list(video_id ORDER BY video_id) FILTER (video_id IS NOT NULL AND NOT is_rated), []) AS pending
FROM due
GROUP BY student_id
