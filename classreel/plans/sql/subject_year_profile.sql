-- uses: talk_pages
WITH dated AS (
    SELECT *, if(regexp_matches(published_at, '^[0-9]{4}-'), published_at[:4], 'unknown') AS published FROM talk_pages
),
members AS (
    SELECT unnest(subjects) AS subject, published, seconds FROM dated
    UNION ALL SELECT '(all)', published, seconds FROM dated
)
SELECT subject, coalesce(published, '(all)') AS published_year, count(*) AS talk_count,
       count(seconds) AS timed_talks, coalesce(sum(seconds), 0) / 60 AS total_minutes
FROM members
GROUP BY subject, ROLLUP (published)
