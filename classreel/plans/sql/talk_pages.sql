-- Headline, details and subjects of every talk.
-- uses: talk_headlines, tidy_details, talk_subjects
WITH chosen AS (
    SELECT id AS talk_id, description, duration, published_at
    FROM tidy_details
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY description, duration, published_at) = 1
)
SELECT *, CASE WHEN regexp_full_match(duration, '[0-9]{1,9}') THEN duration::BIGINT END AS seconds
FROM talk_headlines LEFT JOIN chosen USING (talk_id) JOIN talk_subjects USING (talk_id)
