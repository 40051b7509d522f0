SELECT job_title, company_region, count(*) AS total_jobs, avg(salary_in_usd) AS average_salary,
       avg(predicted_salary) AS average_prediction,
       avg(abs(predicted_salary - salary_in_usd)) AS mae,
       count(*) FILTER (predicted_salary > salary_in_usd) AS overestimated_jobs
FROM {{scored_salaries}}
GROUP BY job_title, company_region
