-- uses: voted_talks
SELECT unnest(seqs) AS seq, talk_id, unnest(means[:-2]) AS old_avg, unnest(means[2:]) AS new_avg,
       stored_votes + generate_subscripts(seqs, 1) AS total_votes
FROM voted_talks
