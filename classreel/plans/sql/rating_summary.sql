-- A true tie is an odd number of quarters; it is nudged upwards because printf would round it to even.
-- uses: valid_votes
WITH ids AS (SELECT talk_id FROM vote_log UNION SELECT arg FROM read_requests WHERE route = 'rating_summary'),
means AS (
    SELECT talk_id, coalesce(sum(rating) / nullif(count(rating), 0), 0) AS mean, count(rating) AS total_votes
    FROM ids LEFT JOIN valid_votes USING (talk_id) WHERE talk_id IS NOT NULL GROUP BY talk_id
)
SELECT talk_id, printf('%.1f', mean + if(mean * 4 % 2 = 1, 0.01, 0))::DOUBLE AS avg_rating, total_votes FROM means
