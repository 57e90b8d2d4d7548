-- uses: tidy_details
SELECT talk.*, description, duration, published_at, image.url AS main_image_url,
       if(talk.id IS NULL, 1, count(*) OVER (PARTITION BY talk.id)) AS copies
FROM talks talk
LEFT JOIN tidy_details details ON details.id = talk.id
LEFT JOIN talk_images image ON image.id = talk.id
