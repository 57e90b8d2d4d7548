-- uses: dated_entries, valid_votes
SELECT class_id, entry_pos, video_id, assigned_on, count(rating) AS votes_before, avg(rating) AS mean_before
FROM dated_entries LEFT JOIN valid_votes ON talk_id = video_id AND vote_date < assigned_on
WHERE video_id <> '' AND assigned_on IS NOT NULL
GROUP BY ALL
