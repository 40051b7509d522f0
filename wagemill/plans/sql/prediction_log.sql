SELECT * FROM new_predictions
UNION ALL
SELECT year, experience_level, employment_type, job_title, employee_residence, ratio,
       company_location, company_size, predicted_salary
FROM {{answered_requests}}
WHERE reason IS NULL
