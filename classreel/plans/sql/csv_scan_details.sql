-- uses: csv_records
SELECT record[list_position(header, 'id')] AS id,
       trim(regexp_replace(record[list_position(header, 'description')], '[ \t\r\n]+', ' ', 'g'), ' ') AS description,
       record[list_position(header, 'duration')] AS duration,
       record[list_position(header, 'publishedAt')] AS published_at
FROM csv_records
WHERE dataset = 'talk_details' AND list_has_all(header, ['id', 'description', 'duration', 'publishedAt'])
