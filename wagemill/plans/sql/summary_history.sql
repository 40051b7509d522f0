WITH dated AS (
    SELECT experience_level, job_title, CAST(NULL AS DATE) AS since, salary_in_usd, remote_ratio
    FROM {{complete_salaries}}
    UNION ALL
    SELECT experience_level, job_title,
           DATE '1970-01-01' + CAST(floor(epoch(sent_at) / 86400) AS INTEGER),
           salary_in_usd, remote_ratio
    FROM {{usable_messages}}
), versions AS (
    SELECT DISTINCT experience_level, job_title, since AS valid_from FROM dated
), seen AS (
    SELECT *, coalesce(since IS NULL OR since <= valid_from, false) AS covered
    FROM versions JOIN dated USING (experience_level, job_title)
)
SELECT experience_level, job_title, valid_from, min(since) FILTER (NOT covered) AS valid_to,
       avg(salary_in_usd) FILTER (covered) AS average_salary,
       avg(remote_ratio) FILTER (covered) AS remote_ratio_mean,
       count(*) FILTER (covered) AS total_jobs
FROM seen GROUP BY ALL
