SELECT link.id AS source_id, talk.id, talk.title, talk.slug, talk.url, talk.speakers AS speaker, image.url AS image_url
FROM related_videos link
JOIN talks talk ON talk.slug = link.slug
LEFT JOIN talk_images image ON image.id = talk.id
