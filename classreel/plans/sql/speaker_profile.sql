-- uses: talk_headlines, valid_votes, assignment_entries
WITH spoken AS (SELECT speakers, count(*) AS talk_count FROM talk_headlines WHERE speakers IS NOT NULL GROUP BY ALL),
used AS (
    SELECT speakers, count(DISTINCT class_id) AS classes
    FROM talk_headlines JOIN assignment_entries ON video_id = talk_id GROUP BY ALL
),
rated AS (
    SELECT speakers, count(*) AS votes, avg(rating) AS mean_rating
    FROM talk_headlines JOIN valid_votes USING (talk_id) GROUP BY ALL
)
SELECT speakers, talk_count, coalesce(classes, 0) AS class_count, coalesce(votes, 0) AS total_votes, mean_rating
FROM spoken LEFT JOIN used USING (speakers) LEFT JOIN rated USING (speakers)
