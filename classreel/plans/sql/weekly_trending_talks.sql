-- uses: valid_votes
WITH weeks AS (
    SELECT date_trunc('week', vote_date)::DATE AS week_start, talk_id, count(*) AS total_votes
    FROM valid_votes WHERE voted_at IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT weeks.*, coalesce(earlier.total_votes, 0) AS previous_votes, weeks.total_votes - previous_votes AS rise
    FROM weeks LEFT JOIN weeks earlier ON earlier.talk_id = weeks.talk_id AND earlier.week_start = weeks.week_start - 7
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, talk_id)::INT AS rank,
       talk_id, total_votes, previous_votes, rise
FROM compared
WHERE rise > 0
QUALIFY rank <= 10
