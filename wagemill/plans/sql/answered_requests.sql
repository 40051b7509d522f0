-- Each request with its values as sent, its answer, and why it is not logged, if it is not.
WITH answered AS (
    SELECT asked.* EXCLUDE (error), predicted_salary,
           CASE WHEN predicted_salary IS NULL THEN coalesce(error, 'Invalid field: work_year') END
               AS error,
           TRY_CAST(regexp_extract(asked.work_year, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS year,
           TRY_CAST(regexp_extract(asked.remote_ratio, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS ratio
    FROM {{parsed_requests}} AS asked LEFT JOIN {{scored_requests}} USING (request_id)
)
SELECT *,
       CASE WHEN error IS NOT NULL THEN error
            WHEN year IS NULL THEN 'Not an integer: work_year'
            WHEN length(experience_level) > 100 THEN 'Too long: experience_level'
            WHEN length(employment_type) > 100 THEN 'Too long: employment_type'
            WHEN length(job_title) > 100 THEN 'Too long: job_title'
            WHEN length(employee_residence) > 100 THEN 'Too long: employee_residence'
            WHEN remote_ratio IS NOT NULL AND ratio IS NULL THEN 'Not an integer: remote_ratio'
            WHEN length(company_location) > 100 THEN 'Too long: company_location'
            WHEN length(company_size) > 100 THEN 'Too long: company_size' END AS reason
FROM answered
