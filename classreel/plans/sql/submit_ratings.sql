-- uses: voted_talks
SELECT talk_id, coalesce(means[-1], avg_rating) AS avg_rating,
       coalesce(stored_votes + len(ratings), num_votes) AS num_votes, coalesce(len(ratings), 0) AS votes_applied
FROM talk_ids LEFT JOIN talk_ratings USING (talk_id) LEFT JOIN voted_talks USING (talk_id)
