-- uses: talk_ids
WITH records AS (
    SELECT 'talks' AS dataset, id, [slug, speakers, title, url] AS content FROM talks
    UNION ALL SELECT 'talk_details', id, [description, duration, published_at] FROM talk_details
    UNION ALL SELECT 'talk_images', id, [url] FROM talk_images
    UNION ALL SELECT 'talk_tags', id, [tag] FROM talk_tags
    UNION ALL SELECT 'related_videos', id, [slug] FROM related_videos
),
marked AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY dataset, id) AS versions,
           row_number() OVER (PARTITION BY dataset, id, content) AS occurrence
    FROM records LEFT JOIN talk_ids ON talk_id = id
)
SELECT dataset,
       count(content) AS row_count,
       count(content) FILTER (id IS NULL) AS null_id_rows,
       count(*) FILTER (occurrence > 1) AS repeated_rows,
       count(id) FILTER (talk_id IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (versions > 1) AS multi_row_ids,
       (SELECT count(*) FROM talk_ids) - count(DISTINCT talk_id) AS talks_missing
FROM unnest(['talks', 'talk_details', 'talk_images', 'talk_tags', 'related_videos']) datasets(dataset)
LEFT JOIN marked USING (dataset)
GROUP BY dataset
