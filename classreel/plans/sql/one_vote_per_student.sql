-- uses: valid_votes
WITH marked AS (
    SELECT *, student_id <> '' AND row_number() OVER (PARTITION BY talk_id, student_id
                                                      ORDER BY voted_at DESC NULLS LAST, seq DESC) = 1 AS is_latest
    FROM valid_votes
)
SELECT talk_id, count(*) AS total_votes, avg(rating) AS plain_mean, count(*) FILTER (is_latest) AS voters,
       avg(rating) FILTER (is_latest) AS voter_mean
FROM marked
GROUP BY talk_id
