-- uses: valid_votes
WITH means AS (
    SELECT seq, talk_id, sum(rating) OVER so_far / count(*) OVER so_far AS mean, count(*) OVER so_far AS total_votes
    FROM valid_votes WINDOW so_far AS (PARTITION BY talk_id ORDER BY seq)
)
SELECT seq, talk_id, printf('%.1f', mean + if(mean * 4 % 2 = 1, 0.01, 0))::DOUBLE AS avg_rating, total_votes FROM means
