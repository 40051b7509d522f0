SELECT *, rescored_salary - logged_salary AS salary_change
FROM (
    SELECT CAST(work_year AS INTEGER) AS work_year, experience_level, employment_type, job_title,
           employee_residence, CAST(remote_ratio AS INTEGER) AS remote_ratio, company_location,
           company_size, CASE WHEN NOT isnan(logged_salary) THEN logged_salary END AS logged_salary,
           predicted_salary AS rescored_salary
    FROM {{model_rows}}
    WHERE origin = 'log'
)
