-- uses: request_bodies, valid_votes
WITH requests AS (
    SELECT seq, texts['talk_id'] AS talk_id, texts['student_id'] AS student_id, rating,
           if(rating BETWEEN 1 AND 10, 200, 400) AS status
    FROM request_bodies WHERE route = 'log_vote'
),
appended AS (
    SELECT false AS is_new, seq, talk_id, rating FROM valid_votes
    UNION ALL SELECT true, seq, talk_id, rating FROM requests WHERE status = 200 AND talk_id IS NOT NULL
),
means AS (
    SELECT seq, sum(rating) OVER so_far / count(*) OVER so_far AS mean, count(*) OVER so_far AS total_votes
    FROM appended WINDOW so_far AS (PARTITION BY talk_id ORDER BY is_new, seq) QUALIFY is_new
)
SELECT requests.*, printf('%.1f', mean + if(mean * 4 % 2 = 1, 0.01, 0))::DOUBLE AS avg_rating, total_votes
FROM requests LEFT JOIN means USING (seq)
