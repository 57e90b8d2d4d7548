-- uses: vote_receipts
WITH moves AS (SELECT talk_id, max(seq) AS last_move FROM vote_receipts WHERE new_avg <> old_avg GROUP BY talk_id)
SELECT talk_id, len(ratings) AS votes_applied, means[-1] AS running_avg,
       (stored_mean * stored_votes + list_sum(ratings)) / (stored_votes + len(ratings)) AS true_avg,
       running_avg / nullif(true_avg, 0) AS drift_ratio,
       len([seq FOR seq IN seqs IF last_move IS NULL OR seq > last_move]) AS frozen_votes
FROM voted_talks LEFT JOIN moves USING (talk_id)
