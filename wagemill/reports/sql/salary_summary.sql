SELECT experience_level, job_title, avg(salary_in_usd) AS average_salary,
       avg(remote_ratio) AS remote_ratio_mean, count(*) AS total_jobs,
       arg_min(company_size, row_id) AS company_size
FROM {{complete_salaries}}
GROUP BY experience_level, job_title
