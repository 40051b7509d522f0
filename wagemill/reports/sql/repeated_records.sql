SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS copies,
       work_year, experience_level, employment_type, job_title, salary, salary_currency,
       salary_in_usd, employee_residence, remote_ratio, company_location, company_size
FROM job_salaries
GROUP BY ALL
HAVING count(*) > 1
