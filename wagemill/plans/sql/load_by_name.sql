WITH converted AS (
    SELECT *, TRY_CAST(work_year AS INTEGER) AS year,
           TRY_CAST(regexp_extract(salary, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                    AS DOUBLE) AS amount,
           TRY_CAST(round(remote_ratio) AS INTEGER) AS ratio
    FROM staged_salaries
)
SELECT year AS work_year, experience_level, CAST(NULL AS VARCHAR) AS employment_type, job_title,
       amount AS salary, salary_currency, CAST(salary_in_usd AS DOUBLE) AS salary_in_usd,
       employee_residence, ratio AS remote_ratio, company_location, company_size
FROM converted
WHERE (converted.work_year IS NULL OR year IS NOT NULL)
  AND (converted.salary IS NULL OR isfinite(amount))
  AND (converted.remote_ratio IS NULL OR ratio IS NOT NULL)
