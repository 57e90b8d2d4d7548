-- The rows of the vote log that count as votes.
SELECT *, timezone('UTC', voted_at)::DATE AS vote_date
FROM vote_log
WHERE talk_id IS NOT NULL AND rating BETWEEN 1 AND 10
