WITH cleaned AS (
    SELECT *, count(*) OVER (PARTITION BY job_title) AS n,
           lower(trim(regexp_replace(job_title, '[ \t\n\r\x{A0}]+', ' ', 'g'), ' ')) AS clean_title
    FROM {{complete_salaries}}
)
SELECT clean_title, first(job_title ORDER BY n DESC, job_title) AS usual_title,
       count(DISTINCT job_title) AS spellings, avg(salary_in_usd) AS average_salary,
       avg(remote_ratio) AS remote_ratio_mean, count(*) AS total_jobs
FROM cleaned
GROUP BY clean_title
