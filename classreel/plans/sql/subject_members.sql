-- One row per talk and subject.
-- uses: talk_subjects
SELECT talk_id, unnest(subjects) AS subject, is_fallback FROM talk_subjects
