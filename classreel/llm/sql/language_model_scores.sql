WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), trigrams AS (
    SELECT *, lag(c, 2) OVER text AS a, lag(c) OVER text AS b
    FROM (SELECT row_no, unnest(words) AS c, unnest(range(len(words))) AS place FROM texts)
    WINDOW text AS (PARTITION BY row_no ORDER BY place)
), elsewhere AS (
    SELECT row_no, place,
        count(*) OVER () - count(*) OVER (PARTITION BY row_no) AS n0,
        count(*) OVER (PARTITION BY c) - count(*) OVER (PARTITION BY row_no, c) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY row_no, b, c) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY row_no, a, b, c) AS n3
    FROM trigrams
), scored AS (
    SELECT row_no, CASE WHEN n3 > 0 THEN 3 WHEN n2 > 0 THEN 2 WHEN n1 > 0 THEN 1 ELSE 0 END AS used,
        log10(CASE
            WHEN n3 > 0 THEN n3 / lag(n2) OVER text
            WHEN n2 > 0 THEN n2 / lag(n1) OVER text
            WHEN n1 > 0 THEN n1 / n0
            ELSE 1 / (n0 + 1)
        END) + (least(place + 1, 3) - used) * log10(0.4) AS score
    FROM elsewhere
    WINDOW text AS (PARTITION BY row_no ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(score), 0) AS log10_score, pow(10, -avg(score)) AS perplexity,
    count(*) FILTER (used = 0) AS n_unknown, count(*) FILTER (used = 1) AS n_unigram,
    count(*) FILTER (used = 2) AS n_bigram, count(*) FILTER (used = 3) AS n_trigram
FROM texts LEFT JOIN scored USING (row_no)
GROUP BY row_no, doc_id
