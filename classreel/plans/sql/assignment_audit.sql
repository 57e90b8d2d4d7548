-- uses: dated_entries, talk_subjects
SELECT class_id, entry_pos, video_id,
       talk_id IS NULL AS unknown_video,
       (date_text <> '' AND assigned_on IS NULL) IS TRUE AS bad_date,
       (subject <> '' AND NOT list_contains(subjects, subject)) IS TRUE AS subject_mismatch,
       (video_id <> '' AND entry_pos > min(entry_pos) OVER (PARTITION BY class_id, video_id)) IS TRUE AS is_repeat,
       coalesce(prof_email, '') = '' AS no_teacher
FROM dated_entries LEFT JOIN talk_subjects ON talk_id = video_id
QUALIFY unknown_video OR bad_date OR subject_mismatch OR is_repeat OR no_teacher
