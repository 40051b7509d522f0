SELECT work_year, company_region, remote_category, count(*) AS total_jobs,
       avg(salary_in_usd) AS average_salary,
       count(*) / sum(count(*)) OVER (PARTITION BY work_year, company_region) AS job_share
FROM {{scored_salaries}}
GROUP BY work_year, company_region, remote_category
