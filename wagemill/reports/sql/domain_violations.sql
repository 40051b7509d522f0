WITH offences AS (
    SELECT row_id, 'experience_level' AS field_name, experience_level AS bad_value
    FROM job_salaries WHERE experience_level NOT IN ('EN', 'MI', 'SE', 'EX')
    UNION ALL
    SELECT row_id, 'employment_type', employment_type
    FROM job_salaries WHERE employment_type NOT IN ('FT', 'PT', 'FL', 'CT')
    UNION ALL
    SELECT row_id, 'company_size', company_size
    FROM job_salaries WHERE company_size NOT IN ('S', 'M', 'L')
    UNION ALL
    SELECT row_id, 'employee_residence', employee_residence
    FROM job_salaries WHERE employee_residence NOT IN (SELECT alpha_2 FROM country_codes)
    UNION ALL
    SELECT row_id, 'company_location', company_location
    FROM job_salaries WHERE company_location NOT IN (SELECT alpha_2 FROM country_codes)
    UNION ALL
    SELECT row_id, 'remote_ratio', CAST(remote_ratio AS VARCHAR)
    FROM job_salaries WHERE remote_ratio NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT row_id, 'salary_in_usd', CAST(salary_in_usd AS VARCHAR)
    FROM job_salaries WHERE salary_in_usd <= 0
)
SELECT field_name, bad_value, count(*) AS row_count, min(row_id) AS first_row_id
FROM offences
GROUP BY field_name, bad_value
