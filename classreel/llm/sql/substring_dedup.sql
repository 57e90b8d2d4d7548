WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
        AS passage
    FROM words
), counted AS (
    SELECT *, place + 35 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS is_repeated FROM windows
), judged AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS is_cut FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_cut), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id
