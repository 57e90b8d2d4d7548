-- uses: talk_pages
WITH shown AS (
    SELECT talk_id AS arg, coalesce(title, 'Talk Sconosciuto') AS title, coalesce(description, '') AS description,
           coalesce(duration, '') AS duration, subjects, coalesce(url, '') AS url
    FROM talk_pages
)
SELECT seq, arg AS talk_id, subjects IS NOT NULL AS is_found, title, description, duration, subjects, url
FROM read_requests LEFT JOIN shown USING (arg)
WHERE route = 'talk_detail'
