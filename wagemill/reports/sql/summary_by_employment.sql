WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY level_label, employment_label, job_title, size_label) AS n
    FROM {{scored_salaries}}
)
SELECT level_label AS experience_level, employment_label AS employment_type, job_title,
       avg(salary_in_usd) AS average_salary, avg(remote_ratio) AS remote_ratio_mean,
       count(*) AS total_jobs, first(size_label ORDER BY n DESC, size_label) AS company_size
FROM sized
GROUP BY level_label, employment_label, job_title
