WITH judged AS (
    SELECT seq, coalesce(timezone('UTC', voted_at)::DATE::TEXT, 'unknown') AS vote_day,
           CASE WHEN talk_id IS NULL OR voted_at IS NULL OR (rating BETWEEN 1 AND 10) IS NOT TRUE THEN 'invalid'
                WHEN seq > min(seq) OVER (PARTITION BY talk_id, student_id, rating, voted_at) THEN 'double'
                ELSE 'archived' END AS fate
    FROM vote_log
)
SELECT vote_day, count(*) AS log_rows, count(*) FILTER (fate = 'archived') AS archived_rows,
       count(*) FILTER (fate = 'double') AS double_rows, count(*) FILTER (fate = 'invalid') AS invalid_rows,
       max(seq) FILTER (fate = 'archived') AS last_seq
FROM judged
GROUP BY vote_day
