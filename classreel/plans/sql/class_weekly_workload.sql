-- uses: dated_entries, talk_pages
WITH assigned AS (
    SELECT DISTINCT class_id, date_trunc('week', assigned_on)::DATE AS week_start, video_id
    FROM dated_entries
    WHERE video_id <> '' AND assigned_on IS NOT NULL
)
SELECT class_id, week_start, count(*) AS videos, count(seconds) AS timed_videos,
       coalesce(sum(seconds), 0) / 60 AS minutes, minutes > 60 AS is_overloaded
FROM assigned LEFT JOIN talk_pages ON talk_id = video_id
GROUP BY class_id, week_start
