SELECT experience_level, job_title, avg(salary_in_usd) AS average_salary,
       avg(remote_ratio) AS remote_ratio_mean, count(*) AS total_jobs, max(row_id) AS last_row_id
FROM {{complete_salaries}}
GROUP BY experience_level, job_title
