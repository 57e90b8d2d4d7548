-- uses: valid_votes, subject_members
SELECT vote_date, subject, count(*) AS total_votes, avg(rating) AS mean_rating
FROM valid_votes JOIN subject_members USING (talk_id)
WHERE voted_at IS NOT NULL
GROUP BY ALL
