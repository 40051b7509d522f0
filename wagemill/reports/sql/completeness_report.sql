WITH records AS (
    SELECT 'job_salaries' AS table_name,
           ['work_year', 'experience_level', 'employment_type', 'job_title', 'salary',
            'salary_currency', 'salary_in_usd', 'employee_residence', 'remote_ratio',
            'company_location', 'company_size'] AS names,
           [work_year::VARCHAR, experience_level, employment_type, job_title,
            if(isnan(salary), NULL, salary::VARCHAR), salary_currency, salary_in_usd::VARCHAR,
            employee_residence, remote_ratio::VARCHAR, company_location, company_size] AS cells
    FROM job_salaries
    UNION ALL
    SELECT 'new_predictions',
           ['work_year', 'experience_level', 'employment_type', 'job_title', 'employee_residence',
            'remote_ratio', 'company_location', 'company_size', 'predicted_salary'],
           [work_year::VARCHAR, experience_level, employment_type, job_title, employee_residence,
            remote_ratio::VARCHAR, company_location, company_size,
            if(isnan(predicted_salary), NULL, predicted_salary::VARCHAR)]
    FROM new_predictions
), fields AS (
    SELECT table_name, unnest(names) AS field_name, unnest(cells) AS cell,
           len(cells) - list_count(cells) AS gaps
    FROM records
)
SELECT table_name, field_name, count(*) AS total_rows, count(*) FILTER (gaps > 0) AS dropped_rows,
       count(*) FILTER (cell IS NULL) AS missing_rows,
       count(*) FILTER (cell IS NULL AND gaps = 1) AS sole_cause_rows,
       count(*) FILTER (cell = '') AS empty_rows
FROM fields
GROUP BY table_name, field_name
