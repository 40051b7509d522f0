-- A number survives the way through text, so all three exports can be converted alike.
WITH staged AS (
    SELECT CAST(COLUMNS(*) AS VARCHAR) FROM staged_salaries
    UNION ALL BY NAME SELECT CAST(COLUMNS(*) AS VARCHAR) FROM job_salaries
    UNION ALL BY NAME SELECT * FROM {{csv_fields}}
), parsed AS (
    SELECT *, TRY_CAST(regexp_extract(COLUMNS('^(work_year|salary|salary_in_usd|remote_ratio)$'),
                                      '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                       AS DOUBLE) AS 'number_\1'
    FROM staged
), converted AS (
    SELECT *, TRY_CAST(round(number_work_year) AS INTEGER) AS year,
           TRY_CAST(round(number_remote_ratio) AS INTEGER) AS ratio
    FROM parsed
)
SELECT year AS work_year, experience_level, employment_type, job_title, number_salary AS salary,
       salary_currency, number_salary_in_usd AS salary_in_usd, employee_residence,
       ratio AS remote_ratio, company_location, company_size
FROM converted
WHERE (converted.work_year IS NULL OR year IS NOT NULL)
  AND (converted.salary IS NULL OR isfinite(number_salary))
  AND (converted.salary_in_usd IS NULL OR isfinite(number_salary_in_usd))
  AND (converted.remote_ratio IS NULL OR ratio IS NOT NULL)
