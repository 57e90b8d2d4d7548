-- uses: csv_records
SELECT dataset, record[list_position(header, 'id')] AS id, record[list_position(header, name)] AS item
FROM csv_records
JOIN (VALUES ('talk_images', 'url'), ('talk_tags', 'tag'), ('related_videos', 'slug')) items(dataset, name)
    USING (dataset)
WHERE list_has_all(header, ['id', name])
