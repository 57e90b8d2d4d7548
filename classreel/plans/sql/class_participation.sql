-- uses: class_videos, class_members, valid_votes
SELECT class_id, video_id, count(DISTINCT member.student_id) AS class_size, count(DISTINCT vote.student_id) AS voters,
       count(rating) AS total_votes, avg(rating) AS mean_rating, voters / nullif(class_size, 0) AS participation
FROM class_videos
LEFT JOIN class_members member USING (class_id)
LEFT JOIN valid_votes vote ON vote.student_id = member.student_id AND vote.talk_id = video_id
GROUP BY class_id, video_id
