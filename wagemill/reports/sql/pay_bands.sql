SELECT experience_level, job_title, count(*) AS total_jobs, min(salary_in_usd) AS min_salary,
       quantile_cont(salary_in_usd, 0.1) AS p10, quantile_cont(salary_in_usd, 0.25) AS p25,
       quantile_cont(salary_in_usd, 0.5) AS p50, quantile_cont(salary_in_usd, 0.75) AS p75,
       quantile_cont(salary_in_usd, 0.9) AS p90, max(salary_in_usd) AS max_salary
FROM {{complete_salaries}}
GROUP BY experience_level, job_title
