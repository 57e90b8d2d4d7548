-- Each talk with accepted rating requests: its votes in order, and its mean before the first and after each.
-- uses: vote_request_validation
WITH gathered AS (
    SELECT talk_id, coalesce(avg_rating, 0) AS stored_mean, greatest(num_votes, 0) AS stored_votes,
           list(seq ORDER BY seq) AS seqs, list(rating ORDER BY seq) AS ratings
    FROM vote_request_validation LEFT JOIN talk_ratings USING (talk_id)
    WHERE status = 200
    GROUP BY ALL
)
SELECT *,
       list_reduce(
           [[rating] FOR rating IN ratings],
           lambda means, vote: list_append(means, printf(
               '%.1f', (means[-1] * (stored_votes + len(means) - 1) + vote[1]) / (stored_votes + len(means)))::DOUBLE),
           [stored_mean]) AS means
FROM gathered
