-- uses: talk_pages, related_cards
WITH images AS (SELECT id AS talk_id, min(url) AS main_image_url FROM talk_images GROUP BY id),
tag_lists AS (
    SELECT id AS talk_id, coalesce(list(tag ORDER BY tag) FILTER (tag IS NOT NULL), []) AS tags
    FROM talk_tags GROUP BY id
),
card_lists AS (
    SELECT source_id AS talk_id,
           list(struct_pack(id, title, slug, url, speaker, image_url)
                ORDER BY id NULLS FIRST, title NULLS FIRST, slug, url NULLS FIRST, speaker NULLS FIRST,
                         image_url NULLS FIRST) AS related_videos_data
    FROM related_cards GROUP BY source_id
)
SELECT talk_id AS _id, slug, speakers, title, url, description, duration, published_at, main_image_url, tags,
       subjects, related_videos_data
FROM talk_pages
LEFT JOIN images USING (talk_id)
LEFT JOIN tag_lists USING (talk_id)
LEFT JOIN card_lists USING (talk_id)
