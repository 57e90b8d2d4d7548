WITH links AS (SELECT id AS source_id, slug, count(*) AS copies FROM related_videos GROUP BY ALL),
resolved AS (
    SELECT source_id, slug, copies, count(DISTINCT id) AS targets, bool_or(id = source_id) AS is_own
    FROM links LEFT JOIN talks USING (slug) GROUP BY ALL
)
SELECT * FROM (
    SELECT source_id, slug, copies, targets,
           CASE WHEN NOT EXISTS (SELECT 1 FROM talks WHERE id = source_id) THEN 'unknown_source'
                WHEN targets = 0 THEN 'unknown_slug'
                WHEN targets > 1 THEN 'ambiguous_slug'
                WHEN is_own THEN 'self_link'
                WHEN copies > 1 THEN 'repeated' END AS problem
    FROM resolved
) WHERE problem IS NOT NULL
