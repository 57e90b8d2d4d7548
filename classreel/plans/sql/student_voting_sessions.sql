-- uses: valid_votes
WITH paused AS (
    SELECT *, epoch_us(voted_at) - epoch_us(lag(voted_at) OVER (PARTITION BY student_id ORDER BY voted_at)) AS pause
    FROM valid_votes WHERE voted_at IS NOT NULL AND student_id <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 1800000000) OVER (PARTITION BY student_id ORDER BY voted_at) AS sitting
    FROM paused
)
SELECT student_id, min(voted_at) AS started_at, max(voted_at) AS ended_at, count(*) AS total_votes,
       count(DISTINCT talk_id) AS talk_count, avg(rating) AS mean_rating
FROM numbered
GROUP BY student_id, sitting
