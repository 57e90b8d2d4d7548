WITH texts AS (
    SELECT row_number() OVER () AS row_no, * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS following
    FROM (
        SELECT row_no, is_item, item_id, least(len(words), 10) AS width, unnest(words) AS word,
            unnest(range(len(words))) AS place
        FROM texts
    )
), item_windows AS (
    SELECT item_id, width, following AS passage FROM ahead WHERE is_item AND len(following) = width
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS hit
    FROM (
        SELECT row_no, place, unnest([following[:n] FOR n IN range(1, len(following) + 1)]) AS passage
        FROM ahead WHERE NOT is_item
    ) JOIN item_windows USING (passage)
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id::VARCHAR, ',' ORDER BY hits.item_id::VARCHAR), ''))
        AS items_sha256,
    count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, doc_id
