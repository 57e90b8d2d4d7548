-- uses: dated_entries
SELECT coalesce(nullif(lower(trim(prof_email, ' ')), ''), 'Sconosciuto') AS teacher,
       coalesce(strftime(assigned_on, '%Y-%m'), 'unknown') AS assigned_month,
       count(*) AS entries, count(DISTINCT class_id) AS class_count, count(DISTINCT video_id) AS video_count
FROM dated_entries
WHERE video_id <> ''
GROUP BY ALL
