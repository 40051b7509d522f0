-- A word goes if a window of 50 words over it also starts in a document with a smaller id.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts
),
windows AS (
    SELECT *,
        CASE WHEN place + 49 <= n THEN string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
        ) END AS phrase
    FROM words
),
repeats AS (
    SELECT doc_id, word, place,
        phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS is_repeat
    FROM windows
),
verdicts AS (
    SELECT doc_id, word, place,
        bool_or(is_repeat) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
        ) AS is_removed
    FROM repeats
)
SELECT doc_id,
    count(word) AS n_words,
    count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM texts LEFT JOIN verdicts USING (doc_id)
GROUP BY doc_id
