SELECT work_year, experience_level, company_size, company_location,
       avg(salary_in_usd) AS average_salary, avg(remote_ratio) AS remote_ratio_mean,
       count(*) AS total_jobs, count(DISTINCT job_title) AS distinct_titles
FROM {{complete_salaries}}
GROUP BY CUBE (work_year, experience_level, company_size, company_location)
HAVING count(*) > 0
