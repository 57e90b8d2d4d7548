-- The distinct search texts without outer white space.
WITH stripped AS (
    SELECT regexp_replace(arg, '^[\pZ\t-\r\x85\x{FEFF}]+|[\pZ\t-\r\x85\x{FEFF}]+$', '', 'g') AS search_text
    FROM read_requests WHERE route = 'search'
)
SELECT search_text, if(regexp_full_match(search_text, '[0-9]+'), 'id', 'subject') AS kind, count(*) AS searches
FROM stripped
WHERE search_text <> ''
GROUP BY search_text
