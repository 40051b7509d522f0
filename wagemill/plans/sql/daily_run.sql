WITH ingested AS (
    SELECT * EXCLUDE (record_id) REPLACE (
        TRY_CAST(regexp_extract(work_year, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS work_year,
        TRY_CAST(regexp_extract(salary, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                 AS DOUBLE) AS salary,
        TRY_CAST(regexp_extract(salary_in_usd, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS salary_in_usd,
        TRY_CAST(regexp_extract(remote_ratio, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS remote_ratio)
    FROM {{csv_fields}}
), complete AS (
    SELECT * FROM ingested WHERE COLUMNS(*) IS NOT NULL AND isfinite(salary)
    UNION ALL BY NAME
    SELECT * FROM {{complete_salaries}}
)
SELECT experience_level, CAST(NULL AS VARCHAR) AS employment_type, job_title,
       avg(salary_in_usd) AS average_salary, avg(remote_ratio) AS remote_ratio_mean,
       CAST(count(*) AS INTEGER) AS total_jobs, min(company_size) AS company_size
FROM complete
GROUP BY experience_level, job_title
