SELECT CAST(work_year AS BIGINT) AS work_year, experience_level, employment_type, job_title,
       CAST(remote_ratio AS DOUBLE) AS remote_ratio, employee_residence, company_location,
       company_size, predicted_salary
FROM new_predictions
