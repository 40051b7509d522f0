WITH staged AS (
    SELECT 'all_data' AS dataset_name, * EXCLUDE (salary) FROM {{complete_salaries}}
    UNION ALL BY NAME
    SELECT 'prediction_data' AS dataset_name, * FROM {{complete_predictions}}
    UNION ALL BY NAME
    SELECT 'transformed_data' AS dataset_name, * FROM {{pay_summary}}
    UNION ALL BY NAME
    SELECT 'staged_salaries' AS dataset_name, * FROM staged_salaries
)
SELECT dataset_name, CAST(work_year AS INTEGER) AS work_year, experience_level, employment_type,
       job_title, employee_residence, company_location, predicted_salary
FROM staged
WHERE staged.work_year IS NULL OR TRY_CAST(staged.work_year AS INTEGER) IS NOT NULL
