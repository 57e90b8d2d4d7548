-- uses: subject_members, valid_votes
WITH rated AS (
    SELECT subject, talk_id, count(*) AS total_votes, sum(rating) / count(*) AS mean_rating
    FROM subject_members JOIN valid_votes USING (talk_id) GROUP BY ALL HAVING count(*) >= 5
)
SELECT subject,
       row_number() OVER (PARTITION BY subject ORDER BY mean_rating DESC, total_votes DESC, talk_id)::INT AS rank,
       talk_id, total_votes, mean_rating
FROM rated
QUALIFY rank <= 10
