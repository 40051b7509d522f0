WITH held AS (
    SELECT * EXCLUDE (row_id), count(*) AS copies FROM job_salaries GROUP BY ALL
)
SELECT candidate.*
FROM {{csv_backfill}} AS candidate NATURAL LEFT JOIN held
QUALIFY row_number() OVER (
    PARTITION BY work_year, experience_level, employment_type, job_title, salary, salary_currency,
                 salary_in_usd, employee_residence, remote_ratio, company_location, company_size
    ORDER BY record_id) > coalesce(copies, 0)
