-- The details export with its white space tidied.
SELECT id, trim(regexp_replace(description, '[ \t\r\n]+', ' ', 'g'), ' ') AS description, duration, published_at
FROM talk_details
