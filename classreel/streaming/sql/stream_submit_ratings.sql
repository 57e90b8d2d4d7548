-- uses: voted_talks
SELECT talk_id, means[-1] AS avg_rating, stored_votes + len(ratings) AS num_votes, seqs[-1] AS last_seq FROM voted_talks
