-- The measures of each text, and what is left of it without the boilerplate of its source.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT doc_id, source, md5(text) AS content, line,
        regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]', '', 'g'), '[0-9]+', '0', 'g')
            AS normal,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words
    FROM (SELECT *, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE line_words > 0
),
counted AS (
    SELECT *,
        count(DISTINCT content) OVER (PARTITION BY source, normal) AS with_line,
        count(DISTINCT content) OVER (PARTITION BY source) AS in_source
    FROM lines
),
rated AS (
    SELECT *,
        with_line > 4 AND 100 * with_line > in_source AS is_frequent,
        with_line > 4 AND 100 * with_line <= in_source AS is_shared
    FROM counted
),
shares AS (
    SELECT *,
        sum(if(is_shared, line_words, 0)) OVER (PARTITION BY doc_id, source, content) AS shared,
        sum(if(is_frequent, 0, line_words)) OVER (PARTITION BY doc_id, source, content) AS body
    FROM rated
),
notices AS (
    SELECT source AS host, normal AS notice, true AS is_notice
    FROM shares
    WHERE is_shared
    GROUP BY source, normal
    HAVING max(line_words) >= 3
        AND count(DISTINCT content) FILTER (100 * shared <= 25 * body)
            > greatest(4, count(DISTINCT content) / 2)
),
judged AS (
    SELECT *,
        sum(if(is_notice, line_words, 0)) OVER (PARTITION BY doc_id, source, content) >= 50
            AND 2 * shared > body AS is_quoted
    FROM shares LEFT JOIN notices ON source IS NOT DISTINCT FROM host AND normal = notice
),
by_lines AS (
    SELECT doc_id,
        count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (is_frequent OR is_notice AND NOT is_quoted) AS n_removed_lines,
        sum(line_words) FILTER (is_frequent OR is_notice AND NOT is_quoted) AS n_removed_words
    FROM judged
    GROUP BY doc_id
),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead
        AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM phrases
    WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
by_phrases AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY doc_id
),
measures AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_removed_lines, 0) AS n_removed_lines,
        coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN by_lines USING (doc_id) LEFT JOIN by_phrases USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= 50 AND 2 * n_removed_words <= n_words AS kept,
    n_removed_lines,
    n_removed_words
FROM measures
