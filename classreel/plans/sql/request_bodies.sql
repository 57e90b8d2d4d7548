-- Each write request with its body as a JSON object, the values that count as text, and a numeric rating.
WITH parsed AS (SELECT *, try_cast(coalesce(body, '{}') AS JSON) AS value FROM write_requests),
objects AS (SELECT * EXCLUDE (value), if(json_type(value) = 'OBJECT', value, NULL) AS fields FROM parsed)
SELECT *,
       map_from_entries([(name, fields ->> name) FOR name IN json_keys(fields)
                         IF json_type(fields -> name) IN ('VARCHAR', 'BIGINT', 'UBIGINT')]) AS texts,
       CASE WHEN json_type(fields -> 'rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (fields ->> 'rating')::DOUBLE END AS rating
FROM objects
