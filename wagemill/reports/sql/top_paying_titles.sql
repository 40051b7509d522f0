SELECT work_year, company_location,
       CAST(row_number() OVER (
           PARTITION BY work_year, company_location
           ORDER BY avg(salary_in_usd) DESC, count(*) DESC, job_title) AS INTEGER) AS pay_rank,
       job_title, count(*) AS total_jobs, avg(salary_in_usd) AS average_salary
FROM {{complete_salaries}}
GROUP BY work_year, company_location, job_title
HAVING count(*) >= 5
QUALIFY pay_rank <= 10
