-- Every title asked about is compared with every well-known title.
WITH asked AS (
    SELECT job_title, count(*) AS requests,
           list_distinct(regexp_extract_all(lower(job_title), '[\p{L}\p{M}\p{Nd}]+')) AS words
    FROM {{well_formed_requests}} WHERE job_title IS NOT NULL GROUP BY job_title
), known AS (
    SELECT job_title AS matched_title, count(*) AS matched_jobs,
           list_distinct(regexp_extract_all(lower(job_title), '[\p{L}\p{M}\p{Nd}]+')) AS words
    FROM {{complete_salaries}} GROUP BY job_title HAVING count(*) >= 10
), compared AS (
    SELECT job_title, matched_title,
           len(list_intersect(asked.words, known.words))
               / greatest(1, len(list_distinct(asked.words || known.words))) AS similarity,
           matched_jobs
    FROM asked, known
), best AS (
    SELECT * FROM compared WHERE similarity >= 0.5
    QUALIFY row_number() OVER (
        PARTITION BY job_title ORDER BY similarity DESC, matched_jobs DESC, matched_title) = 1
)
SELECT job_title, requests, matched_title, similarity, matched_jobs
FROM asked LEFT JOIN best USING (job_title)
