-- The pay summary as the snapshot holds it, with each group's first company size in text order.
SELECT experience_level, job_title, avg(salary_in_usd) AS average_salary,
       avg(remote_ratio) AS remote_ratio_mean, count(*) AS total_jobs,
       min(company_size) AS company_size
FROM {{complete_salaries}}
GROUP BY experience_level, job_title
